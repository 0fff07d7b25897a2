WITH tests AS (SELECT id FROM assessment WHERE ayid = 101),
     asked AS (SELECT id FROM question WHERE assid IN (SELECT id FROM tests)),
     counted AS (
         SELECT 'enrolment' AS table_name, count(*) AS rows_before,
                count(*) FILTER (WHERE ayid = 101) AS rows_deleted
         FROM enrolment
         UNION ALL
         SELECT 'assessment', count(*), count(*) FILTER (WHERE ayid = 101) FROM assessment
         UNION ALL
         SELECT 'question', count(*), count(*) FILTER (WHERE assid IN (SELECT id FROM tests)) FROM question
         UNION ALL
         SELECT 'student_eval', count(*), count(*) FILTER (WHERE qid IN (SELECT id FROM asked))
         FROM student_eval)
SELECT table_name, rows_before, rows_deleted, rows_before - rows_deleted AS rows_after FROM counted
