WITH dist AS (SELECT DISTINCT ON (fire_number) * FROM fire_records ORDER BY fire_number)
SELECT year, COUNT(*) AS n FROM dist WHERE year IS NOT NULL GROUP BY year
