WITH v AS (SELECT * FROM visit_submission QUALIFY row_number() OVER (PARTITION BY submission_id) = 1),
q AS (SELECT qfield AS field, min(id) AS question_id, min(qtype) AS qtype
      FROM survey_question WHERE qfield IS NOT NULL GROUP BY qfield),
raw_entries AS (
  SELECT submission_id, unnest(string_split(chkboxes, ',')) AS entry,
         generate_subscripts(string_split(chkboxes, ','), 1) AS pos
  FROM v WHERE chkboxes IS NOT NULL AND chkboxes <> ''),
entries AS (
  SELECT e.submission_id, e.pos, contains(e.entry, '|') AS has_bar,
         split_part(e.entry, '|', 1) AS field,
         CASE WHEN contains(e.entry, '|') THEN split_part(e.entry, '|', 2) END AS answer,
         q.question_id, q.qtype,
         contains(e.entry, '|') AND q.question_id IS NOT NULL AS ok
  FROM raw_entries e LEFT JOIN q ON q.field = split_part(e.entry, '|', 1)),
flags AS (
  SELECT submission_id, NOT bool_and(ok) AS bad_answers,
         bool_or(has_bar AND qtype = 'numeric' AND NOT regexp_full_match(answer, '[0-9]*'))
           AS numeric_invalid
  FROM entries GROUP BY submission_id),
answers AS (
  SELECT submission_id, question_id, arg_max(answer, pos) AS answer
  FROM entries
  WHERE submission_id IN (SELECT submission_id FROM flags WHERE NOT bad_answers)
  GROUP BY submission_id, question_id),
checked AS (
  SELECT v.submission_id, v.schoolid, v.photos, coalesce(f.bad_answers, false) AS bad_answers,
         list_sort(list_filter([
           CASE WHEN regexp_full_match(coalesce(v.email, ''), '\s*') THEN 'email_missing' END,
           CASE WHEN NOT regexp_full_match(coalesce(v.email, ''), '\s*')
                 AND NOT regexp_full_match(v.email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,4}')
                THEN 'email_invalid' END,
           CASE WHEN regexp_full_match(coalesce(v.dateofvisit, ''), '\s*') THEN 'date_missing' END,
           CASE WHEN coalesce(f.numeric_invalid, false) THEN 'numeric_invalid' END,
           CASE WHEN len(list_filter(coalesce(v.photos, []), lambda p:
                  coalesce(CASE WHEN instr(p.filename, '.') > 0
                                THEN substr(p.filename, instr(p.filename, '.')) END
                           IN ('.png', '.jpeg', '.jpg', '.PNG', '.JPEG', '.JPG', '.gif', '.tiff',
                               '.bmp'), false) = false)) > 0
                THEN 'photo_invalid' END], lambda x: x IS NOT NULL)) AS reasons
  FROM v LEFT JOIN flags f USING (submission_id)),
o AS (
  SELECT c.submission_id, c.photos,
         list_sort(list_filter(list_concat(c.reasons, [
           CASE WHEN NOT coalesce(regexp_full_match(trim(c.schoolid, ' '), '[0-9]+')
                                  AND TRY_CAST(trim(c.schoolid, ' ') AS BIGINT) IN (SELECT id FROM school),
                                  false) THEN 'unknown_school' END,
           CASE WHEN c.bad_answers THEN 'bad_answers' END]), lambda x: x IS NOT NULL)) AS reasons
  FROM checked c),
na AS (SELECT submission_id, count(*) AS n FROM answers GROUP BY submission_id),
outcomes AS (
  SELECT o.submission_id, len(o.reasons) = 0 AS accepted, o.reasons,
         CASE WHEN len(o.reasons) = 0 THEN coalesce(na.n, 0) ELSE 0 END::BIGINT AS num_answers,
         CASE WHEN len(o.reasons) = 0 THEN coalesce(len(o.photos), 0) ELSE 0 END::BIGINT AS num_photos
  FROM o LEFT JOIN na USING (submission_id)),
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
SELECT n.submission_id AS visit_id, TRY_CAST(trim(n.schoolid, ' ') AS BIGINT) AS school_id,
       n.name, n.email, n.telephone, n.date_text, n.visit_date, n.comments, n.received_at,
       coalesce(v.verified = 'Y', false) AS verified
FROM norm n JOIN outcomes o USING (submission_id) JOIN v USING (submission_id)
WHERE o.accepted
