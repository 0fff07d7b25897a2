WITH dim AS (
  SELECT s.id AS school_id, c.id AS cluster_id, b.id AS block_id, d.id AS district_id
  FROM school s JOIN boundary c ON c.id = s.bid JOIN boundary b ON b.id = c.parent
  JOIN boundary d ON d.id = b.parent),
v AS (SELECT * FROM visit_submission QUALIFY row_number() OVER (PARTITION BY submission_id) = 1)
SELECT dim.district_id, count(DISTINCT lower(regexp_replace(v.email, '^\s+|\s+$', '', 'g'))) AS approx_visitors
FROM v JOIN (SELECT DISTINCT id FROM school) s ON trim(v.schoolid, ' ') = CAST(s.id AS VARCHAR)
JOIN dim ON dim.school_id = s.id
WHERE v.email IS NOT NULL AND regexp_replace(v.email, '^\s+|\s+$', '', 'g') <> ''
GROUP BY ALL
