-- In-order delivery: each segment is delivered once every segment of its trace
-- at or below its dsn has first arrived.
WITH first_rx AS (
    SELECT trace_id, dsn, min(timestamp) AS first_rx
    FROM receiver_frames
    WHERE proto = 6 AND dsn IS NOT NULL AND framelen > 0
    GROUP BY trace_id, dsn
), delivered AS (
    SELECT trace_id, dsn, first_rx,
           max(first_rx) OVER (PARTITION BY trace_id ORDER BY dsn
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS delivered
    FROM first_rx
)
SELECT trace_id, dsn, first_rx, delivered, delivered - first_rx AS hol_delay
FROM delivered
