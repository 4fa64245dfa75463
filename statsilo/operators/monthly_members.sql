SELECT dataset_id, code, name
FROM dim_members
WHERE dim_id = 'time' AND contains(name, '月')
