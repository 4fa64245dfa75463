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
    GROUP BY request_id, attempt))
SELECT response_id, request_id, dataset_id, endpoint, http_status, body_status, regexp_replace(CASE WHEN body IS NULL THEN NULL WHEN error_msg IS NOT NULL THEN error_msg ELSE substr(body, 1, 200) END, 'appId=[^&\s"''<>]*', 'appId=***', 'g') AS message
FROM kept
WHERE outcome = 'fatal'
