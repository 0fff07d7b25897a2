SELECT area AS village, row_number() OVER (ORDER BY area NULLS LAST)::INTEGER AS position
FROM (SELECT DISTINCT area FROM address)
