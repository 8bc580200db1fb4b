-- per trace, value at position p = N(1 - eps) interpolated, eps = 0.001; null when N*eps < 1
WITH v AS (SELECT trace_id, latency, row_number() OVER (PARTITION BY trace_id ORDER BY latency) - 1 AS i,
                  count(*) OVER (PARTITION BY trace_id) AS n FROM {{latency_multipath}}),
p AS (SELECT trace_id, any_value(n) AS n, CAST(any_value(n) AS DOUBLE) * (1.0::DOUBLE - 0.001::DOUBLE) AS p FROM v GROUP BY trace_id)
SELECT p.trace_id, p.n,
  CASE WHEN p.n * 0.001::DOUBLE < 1 THEN NULL ELSE
    max(v.latency) FILTER (WHERE v.i = floor(p.p))
    + (p.p - floor(p.p)) * (max(v.latency) FILTER (WHERE v.i = least(floor(p.p) + 1, p.n - 1))
                            - max(v.latency) FILTER (WHERE v.i = floor(p.p))) END AS quantile
FROM p JOIN v ON p.trace_id = v.trace_id
GROUP BY p.trace_id, p.n, p.p
