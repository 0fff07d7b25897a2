WITH facts AS (
  SELECT e.ayid, sc.id AS school_id, sc.name AS school_name, sc.bid AS cluster_id, st.sex, st.mt,
         count(*) AS num
  FROM enrolment e
  JOIN student st ON st.id = e.stuid
  JOIN classroom c ON c.id = e.clid
  JOIN school sc ON sc.id = c.sid
  WHERE e.status = 1 AND e.ayid = 102
  GROUP BY ALL),
m AS (SELECT DISTINCT id AS school_id, moi FROM school WHERE moi IS NOT NULL),
r AS (
  SELECT f.school_id, m.moi,
         coalesce(sum(num) FILTER (WHERE mt IS NOT NULL), 0) AS students,
         coalesce(sum(num) FILTER (WHERE mt IS NOT NULL
                                   AND lower(trim(mt, ' ')) <> lower(trim(m.moi, ' '))), 0) AS mismatched
  FROM facts f JOIN m USING (school_id) GROUP BY ALL)
SELECT school_id, moi, students::BIGINT AS students, mismatched::BIGINT AS mismatched,
       CASE WHEN students > 0 THEN mismatched / students END AS share
FROM r
