WITH facts AS (
  SELECT e.ayid, sc.id AS school_id, sc.name AS school_name, sc.bid AS cluster_id, st.sex, st.mt,
         count(*) AS num
  FROM enrolment e
  JOIN student st ON st.id = e.stuid
  JOIN classroom c ON c.id = e.clid
  JOIN school sc ON sc.id = c.sid
  WHERE e.status = 1 AND e.ayid = 102
  GROUP BY ALL),
langs AS (
  SELECT school_id,
         array_to_string(list_transform(string_split(trim(mt, ' '), ' '),
                                        lambda w: upper(w[1]) || lower(w[2:])), ' ') AS mt,
         sum(num) AS num
  FROM facts WHERE mt IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY school_id ORDER BY num DESC, mt) AS r FROM langs),
rows AS (
  SELECT school_id, mt, num FROM ranked WHERE r <= 4 AND mt <> 'Other'
  UNION ALL
  SELECT school_id, 'Others', sum(num) FROM ranked WHERE r > 4 OR mt = 'Other'
  GROUP BY school_id HAVING sum(num) > 0),
tl AS (
SELECT school_id, mt, num::BIGINT AS num,
       row_number() OVER (PARTITION BY school_id ORDER BY num DESC, mt)::INTEGER AS position
FROM rows),
v AS (SELECT * FROM visit_submission QUALIFY row_number() OVER (PARTITION BY submission_id) = 1),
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
  LEFT JOIN survey_question sq ON sq.id = a.question_id),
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
  FROM nd),
sv AS (
  SELECT s.id AS school_id, n.*
  FROM norm n JOIN v ON v.submission_id = n.submission_id
  JOIN (SELECT DISTINCT id FROM school) s ON trim(v.schoolid, ' ') = CAST(s.id AS VARCHAR)),
c AS (SELECT school_id, count(*) AS num_stories, count(date_text) AS num_dated_visits
      FROM sv GROUP BY school_id),
d AS (SELECT school_id, replace(trim(date_text, ' '), '/', '-') AS d, min(submission_id) AS first
      FROM sv WHERE date_text IS NOT NULL GROUP BY ALL),
dl AS (SELECT school_id, list(d ORDER BY first) AS dates FROM d GROUP BY school_id),
cl AS (SELECT school_id,
              list(regexp_replace(comments, '^\s+|\s+$', '', 'g') ORDER BY submission_id) AS comments
       FROM sv WHERE comments IS NOT NULL GROUP BY school_id),
up AS (
  SELECT submission_id, pos::INTEGER AS photo_pos,
         CASE WHEN regexp_full_match(trim(schoolid, ' '), '[0-9]+')
              THEN TRY_CAST(trim(schoolid, ' ') AS BIGINT) END AS school_id,
         ph.filename AS original_file, md5(ph.content) || '.jpg' AS hash_file,
         octet_length(ph.content)::BIGINT AS size, coalesce(ph.verified = 'Y', false) AS verified
  FROM (SELECT submission_id, schoolid, unnest(photos) AS ph, generate_subscripts(photos, 1) AS pos
        FROM v)),
vp AS (
  SELECT u.school_id, list('photos/' || u.hash_file ORDER BY 'photos/' || u.hash_file) AS paths
  FROM up u WHERE u.verified AND u.school_id IN (SELECT id FROM school)
  GROUP BY u.school_id),
pts AS (
  SELECT kind, TRY_CAST(trim(ref_id, ' ') AS BIGINT) AS ref,
         CAST(regexp_extract(coord, '(?:SRID=\d+;)?POINT\s*\(\s*([-+]?\d+(?:\.\d+)?)\s+([-+]?\d+(?:\.\d+)?)\s*\)', 1) AS DOUBLE) AS lon,
         CAST(regexp_extract(coord, '(?:SRID=\d+;)?POINT\s*\(\s*([-+]?\d+(?:\.\d+)?)\s+([-+]?\d+(?:\.\d+)?)\s*\)', 2) AS DOUBLE) AS lat
  FROM geo_point
  WHERE regexp_full_match(trim(ref_id, ' '), '[0-9]+') AND regexp_full_match(coord, '(?:SRID=\d+;)?POINT\s*\(\s*([-+]?\d+(?:\.\d+)?)\s+([-+]?\d+(?:\.\d+)?)\s*\)')),
spts AS (
  SELECT DISTINCT s.id AS school_id, b.type, upper(s.name) AS name, p.lon, p.lat
  FROM pts p JOIN school s ON s.id = p.ref JOIN boundary b ON b.id = s.bid
  WHERE p.kind = 'school'),
dim AS (
  SELECT s.id AS school_id, s.name AS school_name, c.name AS cluster_name, b.name AS block_name,
         d.name AS district_name
  FROM school s
  JOIN boundary c ON c.id = s.bid
  JOIN boundary b ON b.id = c.parent
  JOIN boundary d ON d.id = b.parent),
g AS (
  SELECT school_id,
         sum(CASE WHEN sex = 'male' THEN num ELSE 0 END) AS boys,
         sum(CASE WHEN sex = 'female' THEN num ELSE 0 END) AS girls
  FROM facts GROUP BY school_id),
st AS (SELECT trim(schoolid, ' ') AS k, count(*) AS n FROM v GROUP BY 1),
lg AS (SELECT school_id, list(struct_pack(mt := mt, num := num) ORDER BY position) AS languages
       FROM tl GROUP BY school_id),
fc AS (
  SELECT school_id, map_from_entries(list(struct_pack(k := qtext, v := value))) AS facilities
  FROM (SELECT school_id, qtext,
               CASE WHEN bool_and(coalesce(lower(answer) IN ('yes', 'available and functional',
                                                             'available but not functional'), false))
                    THEN 'Yes' ELSE 'No or Not known' END AS value
        FROM sva WHERE qtext IS NOT NULL GROUP BY school_id, qtext)
  GROUP BY school_id),
pt AS (SELECT school_id, min(struct_pack(lon := lon, lat := lat)) AS p FROM spts GROUP BY school_id)
SELECT dim.school_id,
       upper(left(dim.school_name, 1)) || lower(substr(dim.school_name, 2)) AS name,
       upper(left(dim.cluster_name, 1)) || lower(substr(dim.cluster_name, 2)) AS cluster,
       upper(left(dim.block_name, 1)) || lower(substr(dim.block_name, 2)) AS block,
       upper(left(dim.district_name, 1)) || lower(substr(dim.district_name, 2)) AS district,
       coalesce(g.boys, 0)::BIGINT AS boys, coalesce(g.girls, 0)::BIGINT AS girls,
       (coalesce(g.boys, 0) + coalesce(g.girls, 0))::BIGINT AS students,
       coalesce(st.n, 0)::BIGINT AS num_stories,
       coalesce(c.num_dated_visits, 0)::BIGINT AS num_dated_visits,
       coalesce(lg.languages, []) AS languages,
       coalesce(fc.facilities, MAP {}) AS facilities,
       coalesce(vp.paths, []::VARCHAR[]) AS photos,
       pt.p.lon AS lon, pt.p.lat AS lat
FROM dim
LEFT JOIN g ON g.school_id = dim.school_id
LEFT JOIN st ON st.k = CAST(dim.school_id AS VARCHAR)
LEFT JOIN lg ON lg.school_id = dim.school_id
LEFT JOIN c ON c.school_id = dim.school_id
LEFT JOIN fc ON fc.school_id = dim.school_id
LEFT JOIN vp ON vp.school_id = dim.school_id
LEFT JOIN pt ON pt.school_id = dim.school_id
