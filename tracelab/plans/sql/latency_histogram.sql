-- per trace, 50 equal-width bins from min to max, empty bins included
WITH l AS {{latency_multipath}},
st AS (SELECT trace_id, min(latency) AS mn, max(latency) AS mx, (max(latency) - min(latency)) / 50.0 AS w
       FROM l GROUP BY trace_id),
b AS (SELECT l.trace_id, CASE WHEN w = 0 THEN 0 ELSE least(49, CAST(floor((latency - mn) / w) AS INTEGER)) END AS bin
      FROM l JOIN st ON l.trace_id = st.trace_id),
c AS (SELECT trace_id, bin, count(*) AS n FROM b GROUP BY trace_id, bin),
g AS (SELECT trace_id, mn, mx, w, CAST(k AS INTEGER) AS bin FROM st, range(0, 50) t(k) WHERE w > 0 OR k = 0)
SELECT g.trace_id, g.bin, mn + g.bin * w AS lo,
       CASE WHEN w = 0 OR g.bin = 49 THEN mx ELSE mn + (g.bin + 1) * w END AS hi, coalesce(c.n, 0) AS n
FROM g LEFT JOIN c ON g.trace_id = c.trace_id AND g.bin = c.bin
