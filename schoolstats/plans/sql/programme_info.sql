SELECT pid, max(programme) AS programme, year(min(programme_start))::INTEGER AS start_year,
       max(partner) AS partner
FROM assessment
WHERE pid IS NOT NULL AND partner IS NOT NULL
GROUP BY pid
