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
obs AS (SELECT response_id, dataset_id, unnest(from_json(CASE WHEN json_type(v) = 'ARRAY' THEN v ELSE json('[' || CAST(v AS VARCHAR) || ']') END, '[{"@tab":"VARCHAR","@cat01":"VARCHAR","@area":"VARCHAR","@time":"VARCHAR","@unit":"VARCHAR","$":"VARCHAR"}]')) AS o
  FROM (SELECT response_id, dataset_id, json_extract(sd, '$.DATA_INF.VALUE') AS v
    FROM kept
    WHERE endpoint = 'getStatsData' AND outcome = 'ok')
  WHERE v IS NOT NULL)
SELECT dataset_id, o."@tab" AS tab_code, o."@area" AS area_code, o."@cat01" AS category_code, o."@time" AS time_code, CASE WHEN regexp_full_match(regexp_replace(o."$", '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(o."$", '^\s+|\s+$', '', 'g') AS DECIMAL(18,6)) END AS value, o."$" AS value_raw, o."@unit" AS unit
FROM obs
