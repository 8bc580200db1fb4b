-- per trace, Gaussian kernel density of latency on min, min+h, ..., max with h = (max-min)/250
WITH l AS {{latency_multipath}},
st AS (SELECT trace_id, count(*) AS n, min(latency) AS mn, max(latency) AS mx, (max(latency) - min(latency)) / 250.0 AS h
       FROM l GROUP BY trace_id HAVING max(latency) > min(latency)),
g AS (SELECT trace_id, n, h, mn + k * h AS x FROM st, range(0, 251) t(k) WHERE mn + k * h <= mx)
SELECT g.trace_id, g.x, sum(exp(-pow((g.x - l.latency) / g.h, 2) / 2) / (g.h * sqrt(2 * pi()))) / any_value(g.n) AS y
FROM g JOIN l ON g.trace_id = l.trace_id
GROUP BY g.trace_id, g.x
