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
facts AS (SELECT *, TRY_CAST(json_extract_string(sd, '$.RESULT_INF.NEXT_KEY') AS BIGINT) AS next_key, TRY_CAST(json_extract_string(sd, '$.RESULT_INF.TOTAL_NUMBER') AS BIGINT) AS total_number, CASE WHEN endpoint <> 'getStatsData' THEN 0 WHEN json_extract(sd, '$.DATA_INF.VALUE') IS NULL THEN 0 WHEN json_type(json_extract(sd, '$.DATA_INF.VALUE')) = 'ARRAY' THEN json_array_length(json_extract(sd, '$.DATA_INF.VALUE')) ELSE 1 END AS n_values
  FROM kept),
final AS (SELECT f.*, r.first_at, r.dataset_id AS req_dataset, r.req_start
  FROM facts f
  JOIN (SELECT request_id, max(attempt) AS ma, min(received_at) AS first_at, min(dataset_id) AS dataset_id, min(start_position) AS req_start
    FROM facts
    GROUP BY request_id) r ON f.request_id = r.request_id AND f.attempt = r.ma)
SELECT request_id, req_dataset AS dataset_id, endpoint, attempt AS attempts, CASE WHEN outcome = 'ok' THEN 'ok' WHEN outcome = 'fatal' THEN 'fatal' WHEN attempt >= 5 THEN 'exhausted' ELSE 'incomplete' END AS result, CAST(pow(2, least(attempt, 5) - 1) - 1 AS INTEGER) AS retry_wait_seconds
FROM final
