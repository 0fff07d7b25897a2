WITH v AS (SELECT * FROM visit_submission QUALIFY row_number() OVER (PARTITION BY submission_id) = 1),
up AS (
  SELECT submission_id, pos::INTEGER AS photo_pos,
         CASE WHEN regexp_full_match(trim(schoolid, ' '), '[0-9]+')
              THEN TRY_CAST(trim(schoolid, ' ') AS BIGINT) END AS school_id,
         ph.filename AS original_file, md5(ph.content) || '.jpg' AS hash_file,
         octet_length(ph.content)::BIGINT AS size, coalesce(ph.verified = 'Y', false) AS verified
  FROM (SELECT submission_id, schoolid, unnest(photos) AS ph, generate_subscripts(photos, 1) AS pos
        FROM v))
SELECT hash_file, count(*) AS num_uploads, count(DISTINCT submission_id) AS num_reports,
       count(DISTINCT school_id) AS num_schools
FROM up GROUP BY hash_file HAVING count(*) >= 2
