WITH v AS (SELECT * FROM visit_submission QUALIFY row_number() OVER (PARTITION BY submission_id) = 1)
SELECT count(*) AS num_visits,
       coalesce(sum(CASE WHEN verified = 'Y' THEN 1 ELSE 0 END), 0)::BIGINT AS num_verified_visits,
       coalesce(sum(coalesce(len(photos), 0)), 0)::BIGINT AS num_photos,
       coalesce(sum(coalesce(len(list_filter(photos, lambda p: p.verified = 'Y')), 0)), 0)::BIGINT
         AS num_verified_photos
FROM v
