SELECT area_code, CAST(n AS DOUBLE) AS approx_rows
FROM (SELECT area_code, count(*) AS n
  FROM load_batches
  GROUP BY area_code)
WHERE area_code IS NOT NULL AND n >= 0.05 * (SELECT count(*)
  FROM load_batches)
