-- gaps of 0.2 s and more between in-order delivery times, with the segment that ended each
WITH f AS (SELECT * FROM receiver_frames WHERE proto = 6 AND framelen > 0 AND dsn IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY trace_id, dsn ORDER BY timestamp, framenumber) = 1),
d AS (SELECT *, max(timestamp) OVER (PARTITION BY trace_id ORDER BY dsn) AS delivered FROM f),
t AS (SELECT trace_id, delivered AS end_time, min(dsn) AS dsn, arg_min(src, dsn) AS arrived_by,
             count(*) AS released_segments, sum(framelen) AS released_bytes FROM d GROUP BY trace_id, delivered),
g AS (SELECT *, lag(end_time) OVER (PARTITION BY trace_id ORDER BY end_time) AS start_time FROM t),
o AS (SELECT trace_id, dsn, src, count(DISTINCT framenumber) OVER (PARTITION BY trace_id, dsn) AS sends FROM sender_frames
      WHERE proto = 6 AND framelen > 0 AND dsn IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY trace_id, dsn ORDER BY timestamp, framenumber) = 1)
SELECT g.trace_id, start_time, end_time, end_time - start_time AS duration, g.dsn, arrived_by, o.src AS first_sent_by,
       coalesce(sends, 0) AS sends, released_segments, released_bytes
FROM g LEFT JOIN o ON o.trace_id = g.trace_id AND o.dsn = g.dsn WHERE end_time - start_time >= 0.2
