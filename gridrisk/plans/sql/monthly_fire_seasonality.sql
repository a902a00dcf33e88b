WITH dist AS (SELECT DISTINCT ON (fire_number) * FROM fire_records ORDER BY fire_number)
SELECT MONTH(date) AS month, strftime(date, '%b') AS month_name, COUNT(*) AS n FROM dist GROUP BY 1, 2
