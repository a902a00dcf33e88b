WITH dist AS (SELECT DISTINCT ON (fire_number) * FROM fire_records ORDER BY fire_number)
SELECT CAST(date AS DATE) AS day, COUNT(*) AS n FROM dist GROUP BY 1
