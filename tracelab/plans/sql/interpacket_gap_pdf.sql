-- per trace, Gaussian kernel density of sender-side gaps on a 100-step grid
WITH l AS (SELECT trace_id, ipt AS v FROM {{interpacket_src}} WHERE ipt IS NOT NULL),
st AS (SELECT trace_id, count(*) AS n, min(v) AS mn, max(v) AS mx, (max(v) - min(v)) / 100.0 AS h
       FROM l GROUP BY trace_id HAVING max(v) > min(v)),
g AS (SELECT trace_id, n, h, mn + k * h AS x FROM st, range(0, 101) t(k) WHERE mn + k * h <= mx)
SELECT g.trace_id, g.x, sum(exp(-pow((g.x - l.v) / g.h, 2) / 2) / (g.h * sqrt(2 * pi()))) / any_value(g.n) AS y
FROM g JOIN l ON g.trace_id = l.trace_id
GROUP BY g.trace_id, g.x
