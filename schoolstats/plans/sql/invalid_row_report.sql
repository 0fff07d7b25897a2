SELECT DISTINCT * FROM (
  SELECT 'school' AS table_name, CAST(id AS VARCHAR) AS row_id, 'sex_domain' AS reason FROM school
  WHERE sex IS NOT NULL AND sex NOT IN ('Co-ed', 'Boys', 'Girls')
  UNION ALL SELECT 'school', CAST(id AS VARCHAR), 'dise_code_length' FROM school WHERE length(dise_code) > 14
  UNION ALL SELECT 'student', CAST(id AS VARCHAR), 'sex_domain' FROM student
  WHERE sex IS NOT NULL AND sex NOT IN ('male', 'female')
  UNION ALL SELECT 'classroom', CAST(id AS VARCHAR), 'name_length' FROM classroom WHERE length(name) > 50
  UNION ALL SELECT 'classroom', CAST(id AS VARCHAR), 'section_length' FROM classroom WHERE length(section) > 1
  UNION ALL SELECT 'student_eval', CAST(qid AS VARCHAR), 'grade_length' FROM student_eval WHERE length(grade) > 2
  UNION ALL SELECT 'visit_submission', CAST(submission_id AS VARCHAR), 'name_length' FROM visit_submission WHERE length(name) > 100
  UNION ALL SELECT 'visit_submission', CAST(submission_id AS VARCHAR), 'email_length' FROM visit_submission WHERE length(email) > 100
  UNION ALL SELECT 'visit_submission', CAST(submission_id AS VARCHAR), 'telephone_length' FROM visit_submission WHERE length(telephone) > 50
  UNION ALL SELECT 'visit_submission', CAST(submission_id AS VARCHAR), 'dateofvisit_length' FROM visit_submission WHERE length(dateofvisit) > 50
  UNION ALL SELECT 'visit_submission', CAST(submission_id AS VARCHAR), 'comments_length' FROM visit_submission WHERE length(comments) > 500)
