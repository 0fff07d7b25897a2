WITH dim AS (
  SELECT s.id AS school_id, s.name AS school_name, c.id AS cluster_id, b.id AS block_id,
         d.id AS district_id
  FROM school s
  JOIN boundary c ON c.id = s.bid
  JOIN boundary b ON b.id = c.parent
  JOIN boundary d ON d.id = b.parent),
c AS (SELECT trim(schoolid, ' ') AS k, count(DISTINCT submission_id) AS n
      FROM visit_submission GROUP BY 1),
r AS (SELECT d.district_id, d.school_id, c.n,
             row_number() OVER (PARTITION BY d.district_id ORDER BY c.n DESC, d.school_id) AS position
      FROM (SELECT DISTINCT school_id, district_id FROM dim) d
      JOIN c ON c.k = CAST(d.school_id AS VARCHAR))
SELECT district_id, position::INTEGER AS position, school_id, n::BIGINT AS num_visits
FROM r WHERE position <= 10
