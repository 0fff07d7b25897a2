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
  FROM v LEFT JOIN flags f USING (submission_id))
SELECT submission_id, len(reasons) = 0 AS accepted, reasons FROM checked
