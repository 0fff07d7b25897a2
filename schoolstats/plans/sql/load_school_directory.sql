WITH s AS (SELECT DISTINCT * FROM school),
j AS (
  SELECT s.*, a.area AS village, a.id IS NOT NULL AS has_address, c.id IS NOT NULL AS has_cluster,
         b.id AS block_id, d.id AS district_id
  FROM s
  LEFT JOIN address a ON a.id = s.aid
  LEFT JOIN boundary c ON c.id = s.bid
  LEFT JOIN boundary b ON b.id = c.parent
  LEFT JOIN boundary d ON d.id = b.parent)
SELECT id AS school_id, name, dise_code, cat, sex, moi, mgmt, status, aid AS address_id, village,
       bid AS cluster_id, block_id, district_id
FROM j
WHERE trim(name, ' ' || chr(9) || chr(13) || chr(10)) <> ''
  AND (sex IS NULL OR sex IN ('Co-ed', 'Boys', 'Girls'))
  AND (dise_code IS NULL OR length(dise_code) <= 14)
  AND status IS NOT NULL AND has_address AND has_cluster
