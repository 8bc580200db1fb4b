-- rows and negative latencies per data set and trace
SELECT dataset, trace_id, count(*) AS total, count(*) FILTER (WHERE latency < 0) AS negative FROM (
  SELECT 'careful' AS dataset, trace_id, latency FROM {{latency_careful}}
  UNION ALL
  SELECT 'generator', trace_id, latency FROM {{latency_generator}})
GROUP BY dataset, trace_id
