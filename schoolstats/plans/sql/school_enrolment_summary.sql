WITH facts AS (
  SELECT e.ayid, sc.id AS school_id, sc.name AS school_name, sc.bid AS cluster_id, st.sex, st.mt,
         count(*) AS num
  FROM enrolment e
  JOIN student st ON st.id = e.stuid
  JOIN classroom c ON c.id = e.clid
  JOIN school sc ON sc.id = c.sid
  WHERE e.status = 1 AND e.ayid = 102
  GROUP BY ALL),
g AS (
  SELECT school_id,
         sum(CASE WHEN sex = 'male' THEN num ELSE 0 END) AS boys,
         sum(CASE WHEN sex = 'female' THEN num ELSE 0 END) AS girls
  FROM facts GROUP BY school_id),
v AS (SELECT trim(schoolid, ' ') AS k, count(DISTINCT submission_id) AS n
      FROM visit_submission GROUP BY 1)
SELECT s.id AS school_id, coalesce(g.boys, 0)::BIGINT AS boys, coalesce(g.girls, 0)::BIGINT AS girls,
       (coalesce(g.boys, 0) + coalesce(g.girls, 0))::BIGINT AS students,
       coalesce(v.n, 0)::BIGINT AS num_stories
FROM (SELECT DISTINCT id FROM school) s
LEFT JOIN g ON g.school_id = s.id
LEFT JOIN v ON v.k = CAST(s.id AS VARCHAR)
