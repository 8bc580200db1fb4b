-- per trace and epoch second: bytes and count of first receptions of data segments
WITH f AS (SELECT * FROM (
             SELECT *, row_number() OVER (PARTITION BY trace_id, dsn ORDER BY timestamp, framenumber) AS rn
             FROM receiver_frames WHERE proto = 6 AND dsn IS NOT NULL AND framelen > 0) WHERE rn = 1)
SELECT trace_id, make_timestamp(CAST(floor(timestamp) AS BIGINT) * 1000000) AS window_start,
       sum(framelen) AS bytes, count(*) AS segments
FROM f GROUP BY trace_id, floor(timestamp)
