WITH facts AS (
  SELECT e.ayid, sc.id AS school_id, st.sex, count(*) AS num
  FROM enrolment e JOIN student st ON st.id = e.stuid JOIN classroom c ON c.id = e.clid
  JOIN school sc ON sc.id = c.sid
  WHERE e.status = 1 GROUP BY ALL),
dim AS (
  SELECT s.id AS school_id, c.id AS cluster_id, b.id AS block_id, d.id AS district_id
  FROM school s JOIN boundary c ON c.id = s.bid JOIN boundary b ON b.id = c.parent
  JOIN boundary d ON d.id = b.parent),
ps AS (SELECT ayid, school_id, sum(num) FILTER (WHERE sex = 'male') AS boys,
              sum(num) FILTER (WHERE sex = 'female') AS girls
       FROM facts GROUP BY ALL),
j AS (SELECT ps.*, dim.cluster_id, dim.block_id, dim.district_id FROM ps JOIN dim USING (school_id)),
lv AS (SELECT ayid, 'school' AS level, school_id AS entity_id, boys, girls FROM j
       UNION ALL SELECT ayid, 'cluster', cluster_id, boys, girls FROM j
       UNION ALL SELECT ayid, 'block', block_id, boys, girls FROM j
       UNION ALL SELECT ayid, 'district', district_id, boys, girls FROM j),
g AS (SELECT ayid, level, entity_id, coalesce(sum(boys), 0) AS boys, coalesce(sum(girls), 0) AS girls
      FROM lv GROUP BY ALL)
SELECT ayid, level, entity_id, boys::BIGINT AS boys, girls::BIGINT AS girls,
       CASE WHEN boys > 0 THEN 100.0 * girls / boys END AS girls_per_100_boys
FROM g
