SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS window_start, count(*) AS n_rows, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(value_raw, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(value_raw, '^\s+|\s+$', '', 'g') AS DECIMAL(18,6)) END) IS NULL) AS null_values, count(*) FILTER (WHERE NOT (dataset_id IS NOT NULL AND tab_code IS NOT NULL AND area_code IS NOT NULL AND category_code IS NOT NULL AND time_code IS NOT NULL)) AS null_keys, count(DISTINCT batch_id) AS n_batches
FROM load_batches
GROUP BY 1
