SELECT value_raw, count(*) AS n_rows, count(DISTINCT batch_id) AS n_batches
FROM load_batches
WHERE (CASE WHEN regexp_full_match(regexp_replace(value_raw, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(value_raw, '^\s+|\s+$', '', 'g') AS DECIMAL(18,6)) END) IS NULL
GROUP BY value_raw
