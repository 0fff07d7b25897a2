WITH vals AS (
  SELECT e.stuid, q.assid AS assessment_id, e.qid,
         max(CASE WHEN q.qtype = 1 AND e.mark IS NOT NULL AND e.mark >= q.minmarks
                       AND e.mark <= q.maxmarks THEN CAST(e.mark AS DECIMAL(18, 2))
                  WHEN q.qtype = 0 THEN CASE upper(trim(e.grade, ' '))
                       WHEN 'A' THEN 4 WHEN 'B' THEN 3 WHEN 'C' THEN 2 WHEN 'D' THEN 1
                       WHEN 'E' THEN 0 END END) AS earned,
         max(CASE WHEN q.qtype = 1 AND e.mark IS NOT NULL AND e.mark >= q.minmarks
                       AND e.mark <= q.maxmarks THEN q.maxmarks
                  WHEN q.qtype = 0 AND upper(trim(e.grade, ' ')) IN ('A', 'B', 'C', 'D', 'E')
                  THEN 4 END) AS possible
  FROM student_eval e JOIN question q ON q.id = e.qid
  GROUP BY ALL),
spans AS (
  SELECT a.id AS assessment_id, a.pid, a.ayid,
         a.start = min(a.start) OVER (PARTITION BY a.pid) AS is_first,
         a.start = max(a.start) OVER (PARTITION BY a.pid) AS is_last,
         count(DISTINCT a.start) OVER (PARTITION BY a.pid) AS n
  FROM assessment a WHERE a.pid IS NOT NULL),
k AS (
  SELECT assessment_id, pid, ayid, 'first' AS kind FROM spans WHERE n >= 2 AND is_first
  UNION ALL SELECT assessment_id, pid, ayid, 'last' FROM spans WHERE n >= 2 AND is_last),
rs AS (
  SELECT v.stuid, k.pid, k.ayid, k.kind, 100.0 * sum(earned) / sum(possible) AS score,
         CASE WHEN sum(possible) > 0 THEN
           CASE WHEN sum(earned) * 100 >= sum(possible) * 80 THEN 'A'
                WHEN sum(earned) * 100 >= sum(possible) * 60 THEN 'B'
                WHEN sum(earned) * 100 >= sum(possible) * 40 THEN 'C'
                WHEN sum(earned) * 100 >= sum(possible) * 20 THEN 'D'
                ELSE 'E' END END AS band
  FROM vals v JOIN k USING (assessment_id)
  WHERE v.possible IS NOT NULL
  GROUP BY ALL),
both_rounds AS (
  SELECT f.stuid, f.pid, f.ayid, f.score AS first_score, f.band AS from_band,
         l.score AS last_score, l.band AS to_band
  FROM rs f JOIN rs l ON l.stuid = f.stuid AND l.pid = f.pid AND l.kind = 'last'
  WHERE f.kind = 'first'),
m AS (
  SELECT DISTINCT e.stuid, e.ayid, c.sid AS school_id
  FROM enrolment e JOIN classroom c ON c.id = e.clid
  WHERE c.sid IN (SELECT id FROM school))
SELECT m.school_id, b.pid, count(*) AS num_students, avg(first_score) AS mean_first,
       avg(last_score) AS mean_last, avg(last_score) - avg(first_score) AS gain
FROM both_rounds b JOIN m ON m.stuid = b.stuid AND m.ayid = b.ayid
GROUP BY ALL
