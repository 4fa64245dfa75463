WITH env AS (SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN try(json_keys(body)[1]) END AS k
  FROM api_responses),
env2 AS (SELECT *, TRY_CAST(try(json_extract_string(body, '$."' || k || '".RESULT.STATUS')) AS INTEGER) AS body_status, try(json_extract_string(body, '$."' || k || '".RESULT.ERROR_MSG')) AS error_msg, try(json_extract(body, '$."' || k || '".STATISTICAL_DATA')) AS sd
  FROM env),
tri AS (SELECT *, CASE WHEN http_status IS NULL THEN 'retryable' WHEN http_status = 429 OR http_status BETWEEN 500 AND 599 THEN 'retryable' WHEN http_status <> 200 THEN 'fatal' WHEN k IS NULL THEN 'fatal' WHEN body_status IN (0, 1, 2) THEN 'ok' WHEN body_status IN (200, 201, 202, 203, 299) THEN 'retryable' ELSE 'fatal' END AS outcome
  FROM env2),
kept AS (SELECT *
  FROM tri
  WHERE response_id IN (SELECT min(response_id)
    FROM api_responses
    GROUP BY request_id, attempt)),
obs AS (SELECT extract_id, dataset_id, unnest(from_json(CASE WHEN json_type(v) = 'ARRAY' THEN v ELSE json('[' || CAST(v AS VARCHAR) || ']') END, '[{"@tab":"VARCHAR","@cat01":"VARCHAR","@area":"VARCHAR","@time":"VARCHAR","@unit":"VARCHAR","$":"VARCHAR"}]')) AS o
  FROM (SELECT extract_id, dataset_id, json_extract(sd, '$.DATA_INF.VALUE') AS v
    FROM kept
    JOIN extract_requests USING (request_id)
    WHERE (request_id, attempt) IN (SELECT (request_id, max(attempt)) FROM kept GROUP BY request_id) AND endpoint = 'getStatsData' AND outcome = 'ok')
  WHERE v IS NOT NULL),
both_sides AS (SELECT extract_id, dataset_id, o."@tab" AS tab_code, o."@area" AS area_code, o."@cat01" AS category_code, o."@time" AS time_code, o."$" AS value_raw, o."@unit" AS unit, 1 AS d, 0 AS l
  FROM obs
  UNION ALL
  SELECT extract_id, dataset_id, tab_code, area_code, category_code, time_code, value_raw, unit, 0, 1
  FROM extract_rows),
texts AS (SELECT extract_id, dataset_id, tab_code, area_code, category_code, time_code, value_raw, unit, sum(d) AS d, sum(l) AS l
  FROM both_sides
  GROUP BY ALL)
SELECT extract_id, dataset_id, tab_code, area_code, category_code, time_code,
  CASE WHEN sum(l) = 0 THEN 'lost' WHEN sum(d) = 0 THEN 'added' ELSE 'changed' END AS kind, CAST(sum(d) AS BIGINT) AS delivered, CAST(sum(l) AS BIGINT) AS landed
FROM texts
GROUP BY extract_id, dataset_id, tab_code, area_code, category_code, time_code
HAVING bool_or(d <> l)
