WITH k AS (
  SELECT 'boundary' AS t, CAST(id AS VARCHAR) AS key_value, md5(CAST(b AS VARCHAR)) AS h FROM boundary b
  UNION ALL SELECT 'school', CAST(id AS VARCHAR), md5(CAST(s AS VARCHAR)) FROM school s
  UNION ALL SELECT 'address', CAST(id AS VARCHAR), md5(CAST(a AS VARCHAR)) FROM address a
  UNION ALL SELECT 'classroom', CAST(id AS VARCHAR), md5(CAST(c AS VARCHAR)) FROM classroom c
  UNION ALL SELECT 'student', CAST(id AS VARCHAR), md5(CAST(s AS VARCHAR)) FROM student s
  UNION ALL SELECT 'assessment', CAST(id AS VARCHAR), md5(CAST(a AS VARCHAR)) FROM assessment a
  UNION ALL SELECT 'question', CAST(id AS VARCHAR), md5(CAST(q AS VARCHAR)) FROM question q
  UNION ALL SELECT 'survey_question', CAST(id AS VARCHAR), md5(CAST(q AS VARCHAR)) FROM survey_question q
  UNION ALL SELECT 'student_eval', CAST(qid AS VARCHAR) || '|' || CAST(stuid AS VARCHAR),
                   md5(CAST(e AS VARCHAR)) FROM student_eval e
  UNION ALL SELECT 'visit_submission', CAST(submission_id AS VARCHAR), md5(CAST(v AS VARCHAR))
            FROM visit_submission v
  UNION ALL SELECT 'geo_point', kind || '|' || ref_id, md5(CAST(g AS VARCHAR)) FROM geo_point g)
SELECT t AS table_name, key_value, count(*) AS num_rows, count(DISTINCT h) AS num_distinct_rows
FROM k GROUP BY t, key_value HAVING count(*) > 1
