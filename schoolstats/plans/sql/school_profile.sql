WITH dim AS (
  SELECT s.id AS school_id, s.name AS school_name, c.id AS cluster_id, c.name AS cluster_name,
         b.id AS block_id, b.name AS block_name, d.id AS district_id, d.name AS district_name, d.type
  FROM school s
  JOIN boundary c ON c.id = s.bid
  JOIN boundary b ON b.id = c.parent
  JOIN boundary d ON d.id = b.parent),
s AS (SELECT DISTINCT id, aid, cat, sex, moi, mgmt, dise_code, status FROM school)
SELECT s.id AS school_id,
       upper(left(dim.school_name, 1)) || lower(substr(dim.school_name, 2)) AS name,
       upper(left(dim.district_name, 1)) || lower(substr(dim.district_name, 2)) AS district,
       upper(left(dim.block_name, 1)) || lower(substr(dim.block_name, 2)) AS block,
       upper(left(dim.cluster_name, 1)) || lower(substr(dim.cluster_name, 2)) AS cluster,
       dim.type,
       coalesce(upper(left(s.cat, 1)) || lower(substr(s.cat, 2)), '-') AS cat,
       coalesce(upper(left(s.sex, 1)) || lower(substr(s.sex, 2)), '-') AS sex,
       coalesce(upper(left(s.moi, 1)) || lower(substr(s.moi, 2)), 'Kannada') AS moi,
       coalesce(upper(left(s.mgmt, 1)) || lower(substr(s.mgmt, 2)), '-') AS mgmt,
       coalesce(upper(left(s.dise_code, 1)) || lower(substr(s.dise_code, 2)), '-') AS dise_code,
       s.status, s.status <> 0 AS open,
       coalesce(upper(left(a.address, 1)) || lower(substr(a.address, 2)), '-') AS address,
       coalesce(upper(left(a.area, 1)) || lower(substr(a.area, 2)), '-') AS village,
       coalesce(upper(left(a.pincode, 1)) || lower(substr(a.pincode, 2)), '-') AS pincode
FROM s JOIN dim ON dim.school_id = s.id
LEFT JOIN address a ON a.id = s.aid
