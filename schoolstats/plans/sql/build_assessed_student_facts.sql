WITH vals AS (
  SELECT e.stuid, q.assid AS assessment_id, e.qid,
         max(CASE WHEN q.qtype = 1 AND e.mark IS NOT NULL AND e.mark >= q.minmarks
                       AND e.mark <= q.maxmarks THEN CAST(e.mark AS DECIMAL(18, 2))
                  WHEN q.qtype = 0 THEN CASE upper(trim(e.grade, ' '))
                       WHEN 'A' THEN 4 WHEN 'B' THEN 3 WHEN 'C' THEN 2 WHEN 'D' THEN 1
                       WHEN 'E' THEN 0 END END) AS earned,
         max(CASE WHEN q.qtype = 1 AND e.mark IS NOT NULL AND e.mark >= q.minmarks
                       AND e.mark <= q.maxmarks THEN q.maxmarks
                  WHEN q.qtype = 0 AND upper(trim(e.grade, ' ')) IN ('A', 'B', 'C', 'D', 'E')
                  THEN 4 END) AS possible
  FROM student_eval e JOIN question q ON q.id = e.qid
  GROUP BY ALL),
sat AS (
  SELECT stuid, assessment_id, CASE WHEN sum(possible) > 0 THEN
           CASE WHEN sum(earned) * 100 >= sum(possible) * 80 THEN 'A'
                WHEN sum(earned) * 100 >= sum(possible) * 60 THEN 'B'
                WHEN sum(earned) * 100 >= sum(possible) * 40 THEN 'C'
                WHEN sum(earned) * 100 >= sum(possible) * 20 THEN 'D'
                ELSE 'E' END END AS band
  FROM vals GROUP BY ALL),
classes AS (
  SELECT c.id AS class_id, c.sid AS school_id, trim(c.name, ' ') AS cohort, b.type AS area_type
  FROM classroom c
  JOIN (SELECT DISTINCT id, bid FROM school) s ON s.id = c.sid
  JOIN boundary b ON b.id = s.bid),
detail AS (
  SELECT DISTINCT sat.stuid, sat.assessment_id, e.clid AS class_id, cl.school_id, st.sex, st.mt,
         sat.band
  FROM sat
  JOIN assessment a ON a.id = sat.assessment_id
  JOIN enrolment e ON e.stuid = sat.stuid AND e.ayid = a.ayid
  JOIN student st ON st.id = sat.stuid
  JOIN classes cl ON cl.class_id = e.clid
  WHERE cl.area_type = a.programme_type),
assessed AS (
  SELECT school_id, assessment_id, class_id, sex, mt, count(DISTINCT stuid) AS num
  FROM detail GROUP BY ALL),
bands AS (
  SELECT school_id, assessment_id, class_id, sex, mt, band, count(DISTINCT stuid) AS num
  FROM detail WHERE band IS NOT NULL GROUP BY ALL)
SELECT school_id, assessment_id, class_id, sex, mt, num FROM assessed
