-- per trace and first-send interface: segments, min and lower-median raw delay, negative count
WITH f AS (SELECT trace_id, dsn, timestamp AS tx, src FROM (
             SELECT *, row_number() OVER (PARTITION BY trace_id, dsn ORDER BY timestamp, framenumber) AS rn
             FROM sender_frames WHERE proto = 6 AND framelen > 0 AND dsn IS NOT NULL) WHERE rn = 1),
r AS (SELECT trace_id, dsn, min(timestamp) AS rx FROM receiver_frames
      WHERE proto = 6 AND framelen > 0 AND dsn IS NOT NULL GROUP BY trace_id, dsn),
d AS (SELECT f.trace_id, f.src, r.rx - f.tx AS diff FROM f JOIN r ON f.trace_id = r.trace_id AND f.dsn = r.dsn),
o AS (SELECT *, row_number() OVER (PARTITION BY trace_id, src ORDER BY diff) - 1 AS i,
             count(*) OVER (PARTITION BY trace_id, src) AS n FROM d)
SELECT trace_id, src, n AS segments, min(diff) AS min_diff,
       max(diff) FILTER (WHERE i = (n - 1) // 2) AS median_diff, count(*) FILTER (WHERE diff < 0) AS negative
FROM o GROUP BY trace_id, src, n
