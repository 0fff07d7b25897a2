WITH v AS (SELECT * FROM visit_submission QUALIFY row_number() OVER (PARTITION BY submission_id) = 1),
n AS (
  SELECT submission_id, form_type,
         nullif(trim(schoolid, chr(13) || chr(10) || chr(9)), '') AS schoolid,
         nullif(trim(name, chr(13) || chr(10) || chr(9)), '') AS name,
         nullif(trim(email, chr(13) || chr(10) || chr(9)), '') AS email,
         nullif(trim(telephone, chr(13) || chr(10) || chr(9)), '') AS telephone,
         nullif(trim(dateofvisit, chr(13) || chr(10) || chr(9)), '') AS date_text,
         nullif(substring(trim(replace(comments, chr(10), ' '), chr(13) || chr(10) || chr(9)), 1, 500), '') AS comments,
         received_at
  FROM v),
nd AS (
  SELECT *, trim(date_text, ' ') AS t,
         regexp_full_match(trim(date_text, ' '), '(\d{1,2})[/-](\d{1,2})[/-](\d{4}|\d{2})') AS ok
  FROM n),
norm AS (
  SELECT submission_id, form_type, schoolid, name, email, telephone, date_text,
         CASE WHEN ok THEN try_cast(printf('%04d-%02d-%02d',
              CASE WHEN length(regexp_extract(t, '[/-](\d{4}|\d{2})$', 1)) = 4
                   THEN regexp_extract(t, '[/-](\d{4}|\d{2})$', 1)::INT
                   WHEN regexp_extract(t, '[/-](\d{4}|\d{2})$', 1)::INT < 50
                   THEN 2000 + regexp_extract(t, '[/-](\d{4}|\d{2})$', 1)::INT
                   ELSE 1900 + regexp_extract(t, '[/-](\d{4}|\d{2})$', 1)::INT END,
              regexp_extract(t, '^\d{1,2}[/-](\d{1,2})', 1)::INT,
              regexp_extract(t, '^(\d{1,2})', 1)::INT) AS DATE) END AS visit_date,
         comments, received_at
  FROM nd)
SELECT visit_date, form_type, count(*) AS num_reports,
       count(*) FILTER (WHERE date_diff('day', visit_date, CAST(timezone('UTC', received_at) AS DATE)) > 30) AS num_late
FROM norm WHERE visit_date IS NOT NULL
GROUP BY visit_date, form_type
