WITH dist AS (SELECT DISTINCT ON (fire_number) * FROM fire_records ORDER BY fire_number),
c AS (SELECT general_cause, COUNT(*) AS n FROM dist WHERE general_cause IS NOT NULL GROUP BY 1)
SELECT general_cause, n, 100.0 * n / (SELECT SUM(n) FROM c) AS percent,
  CAST(ROW_NUMBER() OVER (ORDER BY n DESC, general_cause) AS INTEGER) AS rank FROM c
