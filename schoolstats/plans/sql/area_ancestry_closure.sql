WITH RECURSIVE walk(area_id, cur, parent, depth, path) AS (
  SELECT id, id, parent, 0, [id] FROM boundary
  UNION ALL
  SELECT w.area_id, b.id, b.parent, w.depth + 1, list_append(w.path, b.id)
  FROM walk w JOIN boundary b ON b.id = w.parent
  WHERE w.parent IS NOT NULL AND w.parent <> 0 AND NOT list_contains(w.path, b.id)),
ends AS (
  SELECT w.area_id, (w.parent IS NULL OR w.parent = 0) AS complete
  FROM walk w
  WHERE w.parent IS NULL OR w.parent = 0
     OR NOT EXISTS (SELECT 1 FROM boundary b
                    WHERE b.id = w.parent AND NOT list_contains(w.path, b.id)))
SELECT w.area_id, w.cur AS ancestor_id, w.depth::INTEGER AS depth, e.complete
FROM walk w JOIN ends e USING (area_id)
WHERE w.depth >= 1
