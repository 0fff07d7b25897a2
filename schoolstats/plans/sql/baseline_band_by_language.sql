WITH dim AS (
  SELECT s.id AS school_id, s.name AS school_name, c.id AS cluster_id, c.name AS cluster_name,
         b.id AS block_id, b.name AS block_name, d.id AS district_id, d.name AS district_name, d.type
  FROM school s
  JOIN boundary c ON c.id = s.bid
  JOIN boundary b ON b.id = c.parent
  JOIN boundary d ON d.id = b.parent),
vals AS (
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
sat AS (
  SELECT stuid, assessment_id, CASE WHEN sum(possible) > 0 THEN
           CASE WHEN sum(earned) * 100 >= sum(possible) * 80 THEN 'A'
                WHEN sum(earned) * 100 >= sum(possible) * 60 THEN 'B'
                WHEN sum(earned) * 100 >= sum(possible) * 40 THEN 'C'
                WHEN sum(earned) * 100 >= sum(possible) * 20 THEN 'D'
                ELSE 'E' END END AS band
  FROM vals GROUP BY ALL),
classes AS (
  SELECT c.id AS class_id, c.sid AS school_id, trim(c.name, ' ') AS cohort, b.type AS area_type
  FROM classroom c
  JOIN (SELECT DISTINCT id, bid FROM school) s ON s.id = c.sid
  JOIN boundary b ON b.id = s.bid),
detail AS (
  SELECT DISTINCT sat.stuid, sat.assessment_id, e.clid AS class_id, cl.school_id, st.sex, st.mt,
         sat.band
  FROM sat
  JOIN assessment a ON a.id = sat.assessment_id
  JOIN enrolment e ON e.stuid = sat.stuid AND e.ayid = a.ayid
  JOIN student st ON st.id = sat.stuid
  JOIN classes cl ON cl.class_id = e.clid
  WHERE cl.area_type = a.programme_type),
assessed AS (
  SELECT school_id, assessment_id, class_id, sex, mt, count(DISTINCT stuid) AS num
  FROM detail GROUP BY ALL),
bands AS (
  SELECT school_id, assessment_id, class_id, sex, mt, band, count(DISTINCT stuid) AS num
  FROM detail WHERE band IS NOT NULL GROUP BY ALL),
rounds AS (
  SELECT id AS assessment_id, pid, name AS round_name, start AS round_start,
         coalesce(start = min(start) OVER (PARTITION BY pid), false) AS is_baseline
  FROM assessment WHERE pid IS NOT NULL),
a_lv AS (
  SELECT r.pid, r.round_name, r.round_start, r.is_baseline, cl.cohort, x.sex, x.mt,  x.num,
         l.level, l.entity_id
  FROM assessed x
  JOIN (SELECT class_id, cohort FROM classes) cl ON cl.class_id = x.class_id
  JOIN rounds r ON r.assessment_id = x.assessment_id
  JOIN dim d ON d.school_id = x.school_id
  JOIN (SELECT school_id, 'school' AS level, school_id AS entity_id FROM dim
        UNION ALL SELECT school_id, 'cluster', cluster_id FROM dim
        UNION ALL SELECT school_id, 'block', block_id FROM dim
        UNION ALL SELECT school_id, 'district', district_id FROM dim) l
    ON l.school_id = x.school_id),
b_lv AS (
  SELECT r.pid, r.round_name, r.round_start, r.is_baseline, cl.cohort, x.sex, x.mt, x.band, x.num,
         l.level, l.entity_id
  FROM bands x
  JOIN (SELECT class_id, cohort FROM classes) cl ON cl.class_id = x.class_id
  JOIN rounds r ON r.assessment_id = x.assessment_id
  JOIN dim d ON d.school_id = x.school_id
  JOIN (SELECT school_id, 'school' AS level, school_id AS entity_id FROM dim
        UNION ALL SELECT school_id, 'cluster', cluster_id FROM dim
        UNION ALL SELECT school_id, 'block', block_id FROM dim
        UNION ALL SELECT school_id, 'district', district_id FROM dim) l
    ON l.school_id = x.school_id),
n AS (SELECT pid, level, entity_id, cohort, mt, band, sum(num) AS num FROM b_lv WHERE is_baseline
      GROUP BY ALL),
d AS (SELECT pid, level, entity_id, cohort, mt, sum(num) AS den FROM a_lv WHERE is_baseline GROUP BY ALL)
SELECT n.pid, n.level, n.entity_id, n.cohort, n.mt, n.band, n.num::BIGINT AS num,
       d.den::BIGINT AS den, CASE WHEN d.den > 0 THEN ((20000 * n.num + d.den) // (2 * d.den)) / 100.0 END AS pct
FROM n LEFT JOIN d ON d.pid = n.pid AND d.level = n.level AND d.entity_id = n.entity_id
                  AND d.cohort = n.cohort AND d.mt IS NOT DISTINCT FROM n.mt
WHERE n.num > 0
