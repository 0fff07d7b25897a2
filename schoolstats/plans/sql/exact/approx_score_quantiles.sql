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
sc AS (SELECT stuid, assessment_id, 100.0 * sum(earned) / sum(possible) AS score
       FROM vals WHERE possible IS NOT NULL GROUP BY ALL)
SELECT assessment_id, count(*) AS num_scores, list(score ORDER BY score) AS scores
FROM sc GROUP BY assessment_id
