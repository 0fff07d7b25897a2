WITH districts AS (SELECT id FROM boundary WHERE parent = 0),
blocks AS (SELECT b.id FROM boundary b WHERE b.parent IN (SELECT id FROM districts)),
u AS (
  SELECT b.parent AS parent_id, 'district' AS parent_level, b.id AS child_id, b.name AS child_name
  FROM boundary b
  WHERE b.parent IN (SELECT id FROM districts)
    AND b.id IN (SELECT parent FROM boundary WHERE parent IS NOT NULL)
  UNION
  SELECT c.parent, 'block', c.id, c.name FROM boundary c WHERE c.parent IN (SELECT id FROM blocks))
SELECT parent_id, parent_level, child_id, child_name,
       row_number() OVER (PARTITION BY parent_id ORDER BY child_name, child_id)::INTEGER AS position
FROM u
