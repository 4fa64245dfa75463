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
objs AS (SELECT response_id, dataset_id, unnest(from_json(CASE WHEN json_type(co) = 'ARRAY' THEN co ELSE json('[' || CAST(co AS VARCHAR) || ']') END, '[{"@id":"VARCHAR","@name":"VARCHAR","CLASS":"JSON"}]')) AS d
  FROM (SELECT response_id, dataset_id, json_extract(body, '$."' || k || '".METADATA_INF.CLASS_INF.CLASS_OBJ') AS co
    FROM kept
    WHERE endpoint = 'getMetaInfo' AND outcome = 'ok')
  WHERE co IS NOT NULL),
mem AS (SELECT response_id, dataset_id, d."@id" AS dim_id, unnest(from_json(CASE WHEN json_type(d."CLASS") = 'ARRAY' THEN d."CLASS" ELSE json('[' || CAST(d."CLASS" AS VARCHAR) || ']') END, '[{"@code":"VARCHAR","@name":"VARCHAR","@level":"VARCHAR","@parentCode":"VARCHAR"}]')) AS m
  FROM objs
  WHERE d."CLASS" IS NOT NULL)
SELECT response_id, dataset_id, dim_id, m."@code" AS code, m."@name" AS name, TRY_CAST(m."@level" AS INTEGER) AS level, m."@parentCode" AS parent_code
FROM mem
