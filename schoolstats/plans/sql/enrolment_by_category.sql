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
  SELECT s.id AS school_id, d.id AS district_id
  FROM school s JOIN boundary c ON c.id = s.bid JOIN boundary b ON b.id = c.parent
  JOIN boundary d ON d.id = b.parent),
ps AS (SELECT school_id, sum(num) AS students FROM facts GROUP BY school_id),
k AS (SELECT DISTINCT id AS school_id, cat, mgmt FROM school)
SELECT district_id, cat, mgmt, count(*) AS num_schools, sum(students)::BIGINT AS students
FROM ps JOIN dim USING (school_id) JOIN k USING (school_id)
GROUP BY ALL
