WITH RECURSIVE cats AS (SELECT DISTINCT dataset_id, code
  FROM dim_members
  WHERE dim_id = 'cat01'),
par AS (SELECT dataset_id, code, min(parent_code) AS parent
  FROM dim_members
  WHERE dim_id = 'cat01'
  GROUP BY dataset_id, code),
link AS (SELECT p.dataset_id, p.code, p.parent
  FROM par p
  JOIN cats c ON c.dataset_id = p.dataset_id AND c.code = p.parent),
walk AS (SELECT dataset_id, code, code AS cur, 0 AS depth, [code] AS seen, false AS cyc
  FROM cats
  UNION ALL
  SELECT w.dataset_id, w.code, l.parent, w.depth + 1, list_append(w.seen, l.parent), list_contains(w.seen, l.parent)
  FROM walk w
  JOIN link l ON l.dataset_id = w.dataset_id AND l.code = w.cur
  WHERE NOT w.cyc)
SELECT dataset_id, code, CASE WHEN bool_or(cyc) THEN NULL ELSE arg_max(cur, depth) END AS root_code, CASE WHEN bool_or(cyc) THEN NULL ELSE CAST(max(depth) AS INTEGER) END AS depth
FROM walk
GROUP BY dataset_id, code
