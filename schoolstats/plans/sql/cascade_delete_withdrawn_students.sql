WITH doomed AS (SELECT DISTINCT id FROM student WHERE status = 0)
SELECT 'student' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE id IN (SELECT id FROM doomed)) AS rows_deleted,
       count(*) FILTER (WHERE id NOT IN (SELECT id FROM doomed)) AS rows_after
FROM student
UNION ALL
SELECT 'enrolment', count(*), count(*) FILTER (WHERE stuid IN (SELECT id FROM doomed)),
       count(*) FILTER (WHERE stuid NOT IN (SELECT id FROM doomed))
FROM enrolment
UNION ALL
SELECT 'student_eval', count(*), count(*) FILTER (WHERE stuid IN (SELECT id FROM doomed)),
       count(*) FILTER (WHERE stuid NOT IN (SELECT id FROM doomed))
FROM student_eval
