-- per receiving server: segments, mean, tail quantile (eps 0.01, position rule) and max latency
WITH v AS (SELECT dst, latency, row_number() OVER (PARTITION BY dst ORDER BY latency) - 1 AS i,
                  count(*) OVER (PARTITION BY dst) AS n FROM {{latency_multipath}}),
p AS (SELECT dst, n, CAST(n AS DOUBLE) * (1.0::DOUBLE - 0.01::DOUBLE) AS p FROM v GROUP BY dst, n)
SELECT p.dst, p.n AS segments, avg(v.latency) AS mean_latency,
  CASE WHEN p.n * 0.01::DOUBLE < 1 THEN NULL ELSE
    max(v.latency) FILTER (WHERE v.i = floor(p.p))
    + (p.p - floor(p.p)) * (max(v.latency) FILTER (WHERE v.i = least(floor(p.p) + 1, p.n - 1))
                            - max(v.latency) FILTER (WHERE v.i = floor(p.p))) END AS q001,
  max(v.latency) AS max_latency
FROM p JOIN v ON p.dst IS NOT DISTINCT FROM v.dst
GROUP BY p.dst, p.n, p.p
