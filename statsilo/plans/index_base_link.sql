WITH RECURSIVE months AS (SELECT *
  FROM index_history
  WHERE value IS NOT NULL AND regexp_full_match(time_code, '[0-9]{4}00(0101|0202|0303|0404|0505|0606|0707|0808|0909|1010|1111|1212)')),
bases AS (SELECT dataset_id, area_code, category_code, base_year,
    lead(base_year) OVER (PARTITION BY dataset_id, area_code, category_code ORDER BY base_year) AS newer
  FROM (SELECT DISTINCT dataset_id, area_code, category_code, base_year FROM months)),
steps AS (SELECT b.dataset_id, b.area_code, b.category_code, b.base_year, b.newer,
    CAST(sum(n.value) AS DOUBLE) / nullif(CAST(sum(o.value) AS DOUBLE), 0) AS step
  FROM bases b
  JOIN months o USING (dataset_id, area_code, category_code, base_year)
  JOIN months n ON n.dataset_id = b.dataset_id AND n.area_code = b.area_code AND n.category_code = b.category_code
    AND n.base_year = b.newer AND n.time_code = o.time_code
  WHERE starts_with(o.time_code, b.newer)
  GROUP BY ALL),
factors AS (SELECT dataset_id, area_code, category_code, base_year, CAST(1 AS DOUBLE) AS link_factor
  FROM bases
  WHERE newer IS NULL
  UNION ALL
  SELECT s.dataset_id, s.area_code, s.category_code, s.base_year, f.link_factor * s.step
  FROM steps s
  JOIN factors f ON f.dataset_id = s.dataset_id AND f.area_code = s.area_code AND f.category_code = s.category_code AND f.base_year = s.newer
  WHERE s.step IS NOT NULL)
SELECT dataset_id, area_code, category_code, time_code, base_year, link_factor, CAST(value AS DOUBLE) * link_factor AS index_value
FROM months
JOIN factors USING (dataset_id, area_code, category_code, base_year)
QUALIFY row_number() OVER (PARTITION BY dataset_id, area_code, category_code, time_code ORDER BY base_year DESC) = 1
