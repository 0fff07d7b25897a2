WITH dim AS (
  SELECT s.id AS school_id, s.name AS school_name, c.id AS cluster_id, c.name AS cluster_name,
         b.id AS block_id, b.name AS block_name, d.id AS district_id, d.name AS district_name, d.type
  FROM school s
  JOIN boundary c ON c.id = s.bid
  JOIN boundary b ON b.id = c.parent
  JOIN boundary d ON d.id = b.parent)
SELECT e.stuid, e.clid, e.ayid, e.status
FROM enrolment e
WHERE e.clid IN (SELECT c.id FROM classroom c JOIN dim ON dim.school_id = c.sid
                 WHERE dim.district_id = 1)
