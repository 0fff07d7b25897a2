WITH facts AS (
  SELECT e.ayid, sc.id AS school_id, sc.name AS school_name, sc.bid AS cluster_id, st.sex, st.mt,
         count(*) AS num
  FROM enrolment e
  JOIN student st ON st.id = e.stuid
  JOIN classroom c ON c.id = e.clid
  JOIN school sc ON sc.id = c.sid
  WHERE e.status = 1 AND e.ayid = 102
  GROUP BY ALL),
langs AS (
  SELECT school_id,
         array_to_string(list_transform(string_split(trim(mt, ' '), ' '),
                                        lambda w: upper(w[1]) || lower(w[2:])), ' ') AS mt,
         sum(num) AS num
  FROM facts WHERE mt IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY school_id ORDER BY num DESC, mt) AS r FROM langs),
rows AS (
  SELECT school_id, mt, num FROM ranked WHERE r <= 4 AND mt <> 'Other'
  UNION ALL
  SELECT school_id, 'Others', sum(num) FROM ranked WHERE r > 4 OR mt = 'Other'
  GROUP BY school_id HAVING sum(num) > 0)
SELECT school_id, mt, num::BIGINT AS num,
       row_number() OVER (PARTITION BY school_id ORDER BY num DESC, mt)::INTEGER AS position
FROM rows
