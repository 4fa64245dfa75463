SELECT time_code, CASE WHEN time_code IS NULL THEN 'missing' WHEN (regexp_full_match(time_code, '[0-9]{4}00(0[1-9]|1[0-2])[0-9]{2}') AND substr(time_code, 7, 2) = substr(time_code, 9, 2)) THEN 'month' WHEN regexp_full_match(time_code, '[0-9]{4}000000') THEN 'year' ELSE 'invalid' END AS kind, count(*) AS n_rows
FROM load_batches
GROUP BY time_code
