SELECT request_id, attempt, count(*) AS copies, min(response_id) AS kept_response_id, count(DISTINCT {'s': http_status, 'b': body}) = 1 AS same_body
FROM api_responses
GROUP BY request_id, attempt
HAVING count(*) >= 2
