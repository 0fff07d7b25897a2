WITH dim AS (
  SELECT s.id AS school_id, s.name AS school_name, c.id AS cluster_id, b.id AS block_id,
         d.id AS district_id
  FROM school s
  JOIN boundary c ON c.id = s.bid
  JOIN boundary b ON b.id = c.parent
  JOIN boundary d ON d.id = b.parent),
open_schools AS (
  SELECT DISTINCT d.* FROM dim d
  WHERE d.school_id IN (SELECT id FROM school WHERE status <> 0)),
visited AS (
  SELECT DISTINCT s.id AS school_id FROM school s
  WHERE CAST(s.id AS VARCHAR) IN (SELECT trim(schoolid, ' ') FROM visit_submission))
SELECT school_id, school_name AS name, cluster_id, block_id, district_id
FROM open_schools WHERE school_id NOT IN (SELECT school_id FROM visited)
