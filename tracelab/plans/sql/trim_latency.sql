-- latency rows strictly inside (first send + 5 s, last send - 5 s) of their trace
SELECT * EXCLUDE (lo, hi) FROM (
  SELECT *, min(src_timestamp) OVER (PARTITION BY trace_id) AS lo, max(src_timestamp) OVER (PARTITION BY trace_id) AS hi
  FROM {{latency_multipath}})
WHERE src_timestamp > lo + 5.0 AND src_timestamp < hi - 5.0
