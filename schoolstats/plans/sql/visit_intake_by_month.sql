WITH v AS (SELECT * FROM visit_submission QUALIFY row_number() OVER (PARTITION BY submission_id) = 1)
SELECT date_trunc('month', CAST(timezone('UTC', received_at) AS DATE))::DATE AS arrival_month,
       form_type, count(*) AS num_reports,
       count(*) FILTER (WHERE verified = 'Y') AS num_verified,
       count(*) FILTER (WHERE coalesce(len(photos), 0) > 0) AS num_with_photos,
       count(*) FILTER (WHERE trim(schoolid, ' ') IN (SELECT CAST(id AS VARCHAR) FROM school))
         AS num_known_school
FROM v GROUP BY ALL
