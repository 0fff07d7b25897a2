WITH v AS (SELECT DISTINCT submission_id, nullif(trim(schoolid, ' '), '') AS schoolid
           FROM visit_submission)
SELECT 'school' AS scope, schoolid, count(*) AS num_visits FROM v GROUP BY schoolid
UNION ALL
SELECT 'all', NULL, count(*) FROM v
