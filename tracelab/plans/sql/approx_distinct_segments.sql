-- per trace, distinct dsn sent (exact)
SELECT trace_id, count(DISTINCT dsn) AS segments FROM sender_frames WHERE dsn IS NOT NULL GROUP BY trace_id
