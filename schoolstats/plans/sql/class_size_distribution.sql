SELECT c.id AS class_id, e.ayid, c.sid AS school_id, trim(c.name, ' ') AS cohort, c.section,
       count(DISTINCT e.stuid) AS students
FROM enrolment e JOIN classroom c ON c.id = e.clid
WHERE e.status = 1
GROUP BY ALL
