WITH en AS (
  SELECT DISTINCT e.stuid, c.sid AS school_id, e.ayid
  FROM enrolment e JOIN classroom c ON c.id = e.clid
  WHERE e.status = 1 AND c.sid IN (SELECT id FROM school)),
c AS (SELECT school_id, ayid, count(*) AS students FROM en GROUP BY ALL),
f AS (SELECT min(ayid) AS first FROM enrolment)
SELECT c.school_id, c.ayid, c.students::BIGINT AS students,
       CASE WHEN c.ayid - 1 >= f.first THEN coalesce(p.students, 0) END::BIGINT AS prev_students,
       (c.students - CASE WHEN c.ayid - 1 >= f.first THEN coalesce(p.students, 0) END)::BIGINT AS change
FROM c CROSS JOIN f LEFT JOIN c p ON p.school_id = c.school_id AND p.ayid = c.ayid - 1
