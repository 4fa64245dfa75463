WITH RECURSIVE env AS (SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN try(json_keys(body)[1]) END AS k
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
    GROUP BY request_id) r ON f.request_id = r.request_id AND f.attempt = r.ma),
req AS (SELECT request_id, req_dataset AS dataset_id, endpoint, req_start AS start_position, first_at, outcome, n_values, next_key, total_number, received_at AS final_at
  FROM final),
data AS (SELECT *
  FROM req
  WHERE endpoint = 'getStatsData'),
nxt AS (SELECT p.request_id, (SELECT c.request_id
    FROM data c
    WHERE c.dataset_id = p.dataset_id AND c.start_position = p.next_key AND c.first_at > p.final_at ORDER BY c.first_at, c.request_id LIMIT 1) AS next_id
  FROM data p
  WHERE p.outcome = 'ok' AND p.next_key IS NOT NULL AND p.next_key <> 0),
chain AS (SELECT d.request_id AS first_request_id, d.request_id AS cur, 1 AS pages, d.n_values AS vals, (d.next_key IS NOT NULL AND d.next_key <> 0) AS has_next
  FROM data d
  WHERE d.start_position IS NULL AND d.outcome = 'ok'
  UNION ALL
  SELECT ch.first_request_id, n.request_id, ch.pages + 1, ch.vals + n.n_values, (n.next_key IS NOT NULL AND n.next_key <> 0)
  FROM chain ch
  JOIN nxt x ON x.request_id = ch.cur
  JOIN data n ON n.request_id = x.next_id
  WHERE n.outcome = 'ok'),
chains AS (SELECT s.request_id AS first_request_id, s.dataset_id, CAST(coalesce(max(c.pages), 0) AS INTEGER) AS pages, CAST(coalesce(arg_max(c.vals, c.pages), 0) AS BIGINT) AS n_values, coalesce(NOT arg_max(c.has_next, c.pages), false) AS complete
  FROM data s
  LEFT
  JOIN chain c ON c.first_request_id = s.request_id
  WHERE s.start_position IS NULL
  GROUP BY s.request_id, s.dataset_id)
SELECT first_request_id, dataset_id, pages, n_values, complete
FROM chains
