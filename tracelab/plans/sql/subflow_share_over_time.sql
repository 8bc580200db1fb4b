-- per trace, second since first send and sending interface: bytes and count of first arrivals
WITH f AS (SELECT * FROM (
             SELECT *, row_number() OVER (PARTITION BY trace_id, dsn ORDER BY timestamp, framenumber) AS rn
             FROM receiver_frames WHERE proto = 6 AND framelen > 0 AND dsn IS NOT NULL) WHERE rn = 1),
t0 AS (SELECT trace_id, min(timestamp) AS t0 FROM sender_frames GROUP BY trace_id),
x AS (SELECT f.trace_id, CAST(floor(f.timestamp - t0.t0) AS BIGINT) AS second, f.src, f.framelen
      FROM f JOIN t0 ON f.trace_id = t0.trace_id)
SELECT trace_id, second, src, sum(framelen) AS bytes, count(*) AS segments FROM x WHERE second >= 0 GROUP BY trace_id, second, src
