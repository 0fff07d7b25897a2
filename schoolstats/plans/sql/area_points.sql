WITH pts AS (
  SELECT kind, TRY_CAST(trim(ref_id, ' ') AS BIGINT) AS ref,
         CAST(regexp_extract(coord, '(?:SRID=\d+;)?POINT\s*\(\s*([-+]?\d+(?:\.\d+)?)\s+([-+]?\d+(?:\.\d+)?)\s*\)', 1) AS DOUBLE) AS lon,
         CAST(regexp_extract(coord, '(?:SRID=\d+;)?POINT\s*\(\s*([-+]?\d+(?:\.\d+)?)\s+([-+]?\d+(?:\.\d+)?)\s*\)', 2) AS DOUBLE) AS lat
  FROM geo_point
  WHERE regexp_full_match(trim(ref_id, ' '), '[0-9]+') AND regexp_full_match(coord, '(?:SRID=\d+;)?POINT\s*\(\s*([-+]?\d+(?:\.\d+)?)\s+([-+]?\d+(?:\.\d+)?)\s*\)')),
areas AS (
  SELECT p.kind, b.id AS area_id,
         array_to_string(list_transform(regexp_extract_all(b.name, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
                                        lambda w: upper(w[1]) || lower(w[2:])), '') AS name,
         p.lon, p.lat,
         row_number() OVER (PARTITION BY p.kind ORDER BY b.name, b.id, p.lon, p.lat)::INTEGER AS position
  FROM pts p JOIN boundary b ON b.id = p.ref
  WHERE p.kind IN ('district', 'block', 'cluster', 'preschooldistrict', 'project', 'circle'))
SELECT * FROM areas
