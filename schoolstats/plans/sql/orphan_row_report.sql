SELECT 'school.aid' AS relation, aid AS value, count(*) AS num_rows FROM school
WHERE aid IS NOT NULL AND aid NOT IN (SELECT id FROM address) GROUP BY aid
UNION ALL SELECT 'school.bid', bid, count(*) FROM school
WHERE bid IS NOT NULL AND bid NOT IN (SELECT id FROM boundary) GROUP BY bid
UNION ALL SELECT 'boundary.parent', parent, count(*) FROM boundary
WHERE parent IS NOT NULL AND parent <> 0 AND parent NOT IN (SELECT id FROM boundary) GROUP BY parent
UNION ALL SELECT 'classroom.sid', sid, count(*) FROM classroom
WHERE sid IS NOT NULL AND sid NOT IN (SELECT id FROM school) GROUP BY sid
UNION ALL SELECT 'enrolment.stuid', stuid, count(*) FROM enrolment
WHERE stuid IS NOT NULL AND stuid NOT IN (SELECT id FROM student) GROUP BY stuid
UNION ALL SELECT 'enrolment.clid', clid, count(*) FROM enrolment
WHERE clid IS NOT NULL AND clid NOT IN (SELECT id FROM classroom) GROUP BY clid
UNION ALL SELECT 'student_eval.qid', qid, count(*) FROM student_eval
WHERE qid IS NOT NULL AND qid NOT IN (SELECT id FROM question) GROUP BY qid
UNION ALL SELECT 'student_eval.stuid', stuid, count(*) FROM student_eval
WHERE stuid IS NOT NULL AND stuid NOT IN (SELECT id FROM student) GROUP BY stuid
UNION ALL SELECT 'question.assid', assid, count(*) FROM question
WHERE assid IS NOT NULL AND assid NOT IN (SELECT id FROM assessment) GROUP BY assid
