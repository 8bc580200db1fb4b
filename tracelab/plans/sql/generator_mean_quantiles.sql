-- per generator flow, mean latency (s) and tail quantiles (ms), midnight corrected
WITH v AS (SELECT trace_id, latency AS x, row_number() OVER (PARTITION BY trace_id ORDER BY latency) - 1 AS i,
                  count(*) OVER (PARTITION BY trace_id) AS n FROM {{latency_generator_wrapped}})
SELECT trace_id, avg(x) AS mean_s,
  CASE WHEN n * 0.01::DOUBLE < 1 THEN NULL ELSE (max(v.x) FILTER (WHERE v.i = floor((CAST(n AS DOUBLE) * (1.0::DOUBLE - 0.01::DOUBLE)))) + ((CAST(n AS DOUBLE) * (1.0::DOUBLE - 0.01::DOUBLE)) - floor((CAST(n AS DOUBLE) * (1.0::DOUBLE - 0.01::DOUBLE)))) * (max(v.x) FILTER (WHERE v.i = least(floor((CAST(n AS DOUBLE) * (1.0::DOUBLE - 0.01::DOUBLE))) + 1, n - 1)) - max(v.x) FILTER (WHERE v.i = floor((CAST(n AS DOUBLE) * (1.0::DOUBLE - 0.01::DOUBLE)))))) * 1000.0 END AS q01_ms,
  CASE WHEN n * 0.001::DOUBLE < 1 THEN NULL ELSE (max(v.x) FILTER (WHERE v.i = floor((CAST(n AS DOUBLE) * (1.0::DOUBLE - 0.001::DOUBLE)))) + ((CAST(n AS DOUBLE) * (1.0::DOUBLE - 0.001::DOUBLE)) - floor((CAST(n AS DOUBLE) * (1.0::DOUBLE - 0.001::DOUBLE)))) * (max(v.x) FILTER (WHERE v.i = least(floor((CAST(n AS DOUBLE) * (1.0::DOUBLE - 0.001::DOUBLE))) + 1, n - 1)) - max(v.x) FILTER (WHERE v.i = floor((CAST(n AS DOUBLE) * (1.0::DOUBLE - 0.001::DOUBLE)))))) * 1000.0 END AS q001_ms,
  CASE WHEN n * 0.0001::DOUBLE < 1 THEN NULL ELSE (max(v.x) FILTER (WHERE v.i = floor((CAST(n AS DOUBLE) * (1.0::DOUBLE - 0.0001::DOUBLE)))) + ((CAST(n AS DOUBLE) * (1.0::DOUBLE - 0.0001::DOUBLE)) - floor((CAST(n AS DOUBLE) * (1.0::DOUBLE - 0.0001::DOUBLE)))) * (max(v.x) FILTER (WHERE v.i = least(floor((CAST(n AS DOUBLE) * (1.0::DOUBLE - 0.0001::DOUBLE))) + 1, n - 1)) - max(v.x) FILTER (WHERE v.i = floor((CAST(n AS DOUBLE) * (1.0::DOUBLE - 0.0001::DOUBLE)))))) * 1000.0 END AS q0001_ms,
  CASE WHEN n * 0.00001::DOUBLE < 1 THEN NULL ELSE (max(v.x) FILTER (WHERE v.i = floor((CAST(n AS DOUBLE) * (1.0::DOUBLE - 0.00001::DOUBLE)))) + ((CAST(n AS DOUBLE) * (1.0::DOUBLE - 0.00001::DOUBLE)) - floor((CAST(n AS DOUBLE) * (1.0::DOUBLE - 0.00001::DOUBLE)))) * (max(v.x) FILTER (WHERE v.i = least(floor((CAST(n AS DOUBLE) * (1.0::DOUBLE - 0.00001::DOUBLE))) + 1, n - 1)) - max(v.x) FILTER (WHERE v.i = floor((CAST(n AS DOUBLE) * (1.0::DOUBLE - 0.00001::DOUBLE)))))) * 1000.0 END AS q00001_ms
FROM v GROUP BY trace_id, n
