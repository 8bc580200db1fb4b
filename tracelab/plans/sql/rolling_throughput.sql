-- per trace, title and 1 s window sliding by 0.1 s on the relative time axis: bytes/s and count
WITH j0 AS {{journey}},
z AS (SELECT trace_id, min(src_timestamp) AS t0 FROM j0 GROUP BY trace_id),
rx AS (SELECT j0.*, t0, row_number() OVER (PARTITION BY j0.trace_id, jobid ORDER BY dst_timestamp, dst_framenumber, tasknum) AS rxnum
       FROM j0 JOIN z ON j0.trace_id = z.trace_id WHERE dst_timestamp IS NOT NULL),
k AS (SELECT trace_id, CASE WHEN rxnum = 1 THEN 'throughput' ELSE 'redundant' END AS title, framelen,
             dst_timestamp - t0 AS x, CAST(floor((dst_timestamp - t0) * 1000000) AS BIGINT) AS u
      FROM rx WHERE dst_timestamp >= t0 + 0.0 AND dst_timestamp <= t0 + 600.0)
, ws AS (SELECT trace_id, title, framelen, (u // 100000 - kk) * 100000 AS s, u FROM k, range(0, 10) t(kk)),
agg AS (SELECT trace_id, title, s, sum(framelen) AS b, count(*) AS c FROM ws WHERE u >= s AND u < s + 1000000 AND s >= 0
        GROUP BY trace_id, title, s)
SELECT trace_id, title, s / 1000000.0 AS x, CAST(b AS DOUBLE) / 1.0 AS y, c AS pktcount FROM agg
