WITH dist AS (SELECT DISTINCT ON (fire_number) * FROM fire_records ORDER BY fire_number),
per_day AS (SELECT CAST(date AS DATE) AS day, COUNT(*) AS n FROM dist GROUP BY 1),
bins AS (SELECT CAST(i AS INTEGER) AS bin, 30.0 * i / 29 AS lower, 30.0 * (i + 1) / 29 AS upper FROM range(29) t(i))
SELECT b.bin, b.lower, b.upper,
  (SELECT COUNT(*) FROM per_day p WHERE (p.n >= b.lower AND p.n < b.upper) OR (b.bin = 28 AND p.n = 30)) AS days
FROM bins b
