WITH u AS (
  SELECT DISTINCT a.area AS village, s.id AS school_id, s.name AS school_name
  FROM school s JOIN address a ON a.id = s.aid
  WHERE a.area IS NOT NULL)
SELECT village, school_id, school_name,
       row_number() OVER (PARTITION BY village ORDER BY school_name, school_id)::INTEGER AS position
FROM u
