WITH q AS (
  SELECT *, row_number() OVER (PARTITION BY hiertype ORDER BY id)::INTEGER AS position
  FROM survey_question WHERE hiertype IN (1, 2)),
o AS (
  SELECT q.*, unnest(options) AS opt, generate_subscripts(options, 1)::INTEGER AS option_pos
  FROM q WHERE len(options) > 0)
SELECT hiertype, id AS question_id, position, qtext, qfield, qtype, option_pos,
       opt.field AS option_field, opt.label AS option_label
FROM o
UNION ALL
SELECT hiertype, id, position, qtext, qfield, qtype, NULL, NULL, NULL
FROM q WHERE options IS NULL OR len(options) = 0
