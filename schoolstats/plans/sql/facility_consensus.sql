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
owners AS (
  SELECT v.submission_id, s.id AS school_id
  FROM v JOIN (SELECT DISTINCT id FROM school) s ON trim(v.schoolid, ' ') = CAST(s.id AS VARCHAR)),
sva AS (
  SELECT o.school_id, a.submission_id, a.question_id, sq.qtext, a.answer
  FROM answers a JOIN owners o USING (submission_id)
  LEFT JOIN survey_question sq ON sq.id = a.question_id)
SELECT school_id, qtext,
       CASE WHEN bool_and(coalesce(lower(answer) IN ('yes', 'available and functional',
                                                     'available but not functional'), false))
            THEN 'Yes' ELSE 'No or Not known' END AS value
FROM sva GROUP BY school_id, qtext
