-- per trace, CCDF integrated from the density with right rectangles, skipped while the previous x is negative
SELECT trace_id, x,
  1.0 - sum(CASE WHEN px IS NOT NULL AND px >= 0 THEN (x - px) * y ELSE 0 END)
        OVER (PARTITION BY trace_id ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS y
FROM (SELECT *, lag(x) OVER (PARTITION BY trace_id ORDER BY x) AS px FROM {{latency_pdf}})
