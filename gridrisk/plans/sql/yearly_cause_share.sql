WITH dist AS (SELECT DISTINCT ON (fire_number) * FROM fire_records ORDER BY fire_number)
SELECT year, COUNT(*) AS fires, COUNT(*) FILTER (WHERE general_cause = 'Lightning') AS matching,
  100.0 * COUNT(*) FILTER (WHERE general_cause = 'Lightning') / COUNT(*) AS percent
FROM dist WHERE year IS NOT NULL GROUP BY year
