-- per trace: kind, scheduler, count, mean, min, max and the 0.999 tail quantile of multipath latency
WITH s AS (SELECT trace_id, count(*) AS n, avg(latency) AS mean_latency, min(latency) AS min_latency,
                  max(latency) AS max_latency FROM {{latency_multipath}} GROUP BY trace_id)
SELECT s.trace_id, t.kind, lower(trim(t.scheduler)) AS scheduler, s.n, mean_latency, min_latency, max_latency,
       q.quantile AS q999
FROM s LEFT JOIN {{tail_quantile}} q ON q.trace_id = s.trace_id LEFT JOIN traces t ON t.trace_id = s.trace_id
