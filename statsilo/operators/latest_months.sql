SELECT dataset_id, time_code, CAST(rk AS INTEGER) AS rank
FROM (SELECT dataset_id, code AS time_code, row_number() OVER (PARTITION BY dataset_id ORDER BY code DESC) AS rk
  FROM (SELECT DISTINCT dataset_id, code
    FROM dim_members
    WHERE dim_id = 'time' AND contains(name, '月')))
WHERE rk <= 60
