SELECT e.qid, e.stuid, 'no_question' AS anomaly
FROM student_eval e WHERE NOT EXISTS (SELECT 1 FROM question q WHERE q.id = e.qid)
UNION
SELECT e.qid, e.stuid, 'out_of_range'
FROM student_eval e JOIN question q ON q.id = e.qid
WHERE q.qtype = 1 AND (e.mark < q.minmarks OR e.mark > q.maxmarks)
UNION
SELECT e.qid, e.stuid, 'bad_grade'
FROM student_eval e JOIN question q ON q.id = e.qid
WHERE q.qtype = 0 AND e.grade IS NOT NULL AND upper(trim(e.grade)) NOT IN ('A', 'B', 'C', 'D', 'E')
UNION
SELECT qid, stuid, 'both_values' FROM student_eval WHERE mark IS NOT NULL AND grade IS NOT NULL
UNION
SELECT qid, stuid, 'missing_value' FROM student_eval WHERE mark IS NULL AND grade IS NULL
UNION
SELECT qid, stuid, 'conflicting_repeat'
FROM (SELECT DISTINCT qid, stuid, mark, grade FROM student_eval)
GROUP BY qid, stuid HAVING count(*) > 1
