WITH en AS (
  SELECT DISTINCT e.stuid, c.sid AS school_id, e.ayid
  FROM enrolment e JOIN classroom c ON c.id = e.clid
  WHERE e.status = 1 AND c.sid IN (SELECT id FROM school)),
base AS (SELECT * FROM en WHERE ayid + 1 IN (SELECT ayid FROM enrolment)),
f AS (
  SELECT b.school_id, b.ayid,
         EXISTS (SELECT 1 FROM en x WHERE x.stuid = b.stuid AND x.school_id = b.school_id
                 AND x.ayid = b.ayid + 1) AS stay,
         EXISTS (SELECT 1 FROM en x WHERE x.stuid = b.stuid AND x.ayid = b.ayid + 1) AS anyw
  FROM base b)
SELECT school_id, ayid, count(*) AS cohort, count(*) FILTER (WHERE stay) AS stayed,
       count(*) FILTER (WHERE anyw AND NOT stay) AS moved,
       count(*) FILTER (WHERE NOT anyw) AS dropped,
       count(*) FILTER (WHERE stay) / count(*) AS retention
FROM f GROUP BY school_id, ayid
