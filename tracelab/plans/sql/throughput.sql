-- per received row: bytes/s and count over rows of the same trace and title with u' in [u, u + 1 s]
WITH j0 AS {{journey}},
z AS (SELECT trace_id, min(src_timestamp) AS t0 FROM j0 GROUP BY trace_id),
rx AS (SELECT j0.*, t0, row_number() OVER (PARTITION BY j0.trace_id, jobid ORDER BY dst_timestamp, dst_framenumber, tasknum) AS rxnum
       FROM j0 JOIN z ON j0.trace_id = z.trace_id WHERE dst_timestamp IS NOT NULL),
k AS (SELECT trace_id, CASE WHEN rxnum = 1 THEN 'throughput' ELSE 'redundant' END AS title, framelen,
             dst_timestamp - t0 AS x, CAST(floor((dst_timestamp - t0) * 1000000) AS BIGINT) AS u
      FROM rx WHERE dst_timestamp >= t0 + 0.0 AND dst_timestamp <= t0 + 600.0)
SELECT trace_id, title, x,
  CAST(sum(framelen) OVER w AS DOUBLE) / 1.0 AS y, count(*) OVER w AS pktcount
FROM k WINDOW w AS (PARTITION BY trace_id, title ORDER BY u RANGE BETWEEN CURRENT ROW AND 1000000 FOLLOWING)
