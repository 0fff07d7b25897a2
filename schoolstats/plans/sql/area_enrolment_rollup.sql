WITH facts AS (
  SELECT e.ayid, sc.id AS school_id, sc.name AS school_name, sc.bid AS cluster_id, st.sex, st.mt,
         count(*) AS num
  FROM enrolment e
  JOIN student st ON st.id = e.stuid
  JOIN classroom c ON c.id = e.clid
  JOIN school sc ON sc.id = c.sid
  WHERE e.status = 1 AND e.ayid = 102
  GROUP BY ALL),
dim AS (
  SELECT s.id AS school_id, s.name AS school_name, c.id AS cluster_id, c.name AS cluster_name,
         b.id AS block_id, b.name AS block_name, d.id AS district_id, d.name AS district_name, d.type
  FROM school s
  JOIN boundary c ON c.id = s.bid
  JOIN boundary b ON b.id = c.parent
  JOIN boundary d ON d.id = b.parent),
per_school AS (
  SELECT school_id,
         sum(CASE WHEN sex = 'male' THEN num ELSE 0 END) AS boys,
         sum(CASE WHEN sex = 'female' THEN num ELSE 0 END) AS girls
  FROM facts GROUP BY school_id),
j AS (SELECT * FROM per_school JOIN dim USING (school_id))
SELECT 'district' AS level, district_id AS area_id, any_value(district_name) AS area_name,
       any_value(type) AS type, district_id, NULL::BIGINT AS block_id, NULL::BIGINT AS cluster_id,
       count(*) AS num_schools, sum(boys)::BIGINT AS num_boys, sum(girls)::BIGINT AS num_girls,
       (sum(boys) + sum(girls))::BIGINT AS num_students
FROM j GROUP BY district_id
UNION ALL
SELECT 'block', block_id, any_value(block_name), any_value(type), any_value(district_id), block_id,
       NULL, count(*), sum(boys), sum(girls), sum(boys) + sum(girls)
FROM j GROUP BY block_id
UNION ALL
SELECT 'cluster', cluster_id, any_value(cluster_name), any_value(type), any_value(district_id),
       any_value(block_id), cluster_id, count(*), sum(boys), sum(girls), sum(boys) + sum(girls)
FROM j GROUP BY cluster_id
