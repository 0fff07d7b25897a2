WITH RECURSIVE pts AS (
  SELECT kind, TRY_CAST(trim(ref_id, ' ') AS BIGINT) AS ref,
         CAST(regexp_extract(coord, '(?:SRID=\d+;)?POINT\s*\(\s*([-+]?\d+(?:\.\d+)?)\s+([-+]?\d+(?:\.\d+)?)\s*\)', 1) AS DOUBLE) AS lon,
         CAST(regexp_extract(coord, '(?:SRID=\d+;)?POINT\s*\(\s*([-+]?\d+(?:\.\d+)?)\s+([-+]?\d+(?:\.\d+)?)\s*\)', 2) AS DOUBLE) AS lat
  FROM geo_point
  WHERE regexp_full_match(trim(ref_id, ' '), '[0-9]+') AND regexp_full_match(coord, '(?:SRID=\d+;)?POINT\s*\(\s*([-+]?\d+(?:\.\d+)?)\s+([-+]?\d+(?:\.\d+)?)\s*\)')),
spts AS (
  SELECT DISTINCT s.id AS school_id, b.type, upper(s.name) AS name, p.lon, p.lat
  FROM pts p JOIN school s ON s.id = p.ref JOIN boundary b ON b.id = s.bid
  WHERE p.kind = 'school'),
pairs AS (
  SELECT a.school_id, b.school_id AS other_school_id, min(2 * 6371 * asin(sqrt(least(1, greatest(0,
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))))) AS distance_km
  FROM spts a JOIN spts b ON a.school_id <> b.school_id
  WHERE 2 * 6371 * asin(sqrt(least(1, greatest(0,
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))) <= 2
  GROUP BY ALL),
reach(src, dst) AS (
  SELECT DISTINCT school_id, school_id FROM spts
  UNION
  SELECT r.src, p.other_school_id FROM reach r JOIN pairs p ON p.school_id = r.dst)
SELECT src AS school_id, min(dst) AS group_id, count(*) AS group_size FROM reach GROUP BY src
