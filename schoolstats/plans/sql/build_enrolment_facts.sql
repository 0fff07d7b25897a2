SELECT e.ayid, sc.id AS school_id, sc.name AS school_name, sc.bid AS cluster_id, st.sex, st.mt,
       count(*) AS num
FROM enrolment e
JOIN student st ON st.id = e.stuid
JOIN classroom c ON c.id = e.clid
JOIN school sc ON sc.id = c.sid
WHERE e.status = 1
GROUP BY ALL
