WITH pts AS (
  SELECT kind, TRY_CAST(trim(ref_id, ' ') AS BIGINT) AS ref,
         CAST(regexp_extract(coord, '(?:SRID=\d+;)?POINT\s*\(\s*([-+]?\d+(?:\.\d+)?)\s+([-+]?\d+(?:\.\d+)?)\s*\)', 1) AS DOUBLE) AS lon,
         CAST(regexp_extract(coord, '(?:SRID=\d+;)?POINT\s*\(\s*([-+]?\d+(?:\.\d+)?)\s+([-+]?\d+(?:\.\d+)?)\s*\)', 2) AS DOUBLE) AS lat
  FROM geo_point
  WHERE regexp_full_match(trim(ref_id, ' '), '[0-9]+') AND regexp_full_match(coord, '(?:SRID=\d+;)?POINT\s*\(\s*([-+]?\d+(?:\.\d+)?)\s+([-+]?\d+(?:\.\d+)?)\s*\)')),
spts AS (
  SELECT DISTINCT s.id AS school_id, b.type, upper(s.name) AS name, p.lon, p.lat
  FROM pts p JOIN school s ON s.id = p.ref JOIN boundary b ON b.id = s.bid
  WHERE p.kind = 'school')
SELECT * FROM spts
