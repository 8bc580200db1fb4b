-- per trace and sending address: expected next dsn after the previous frame and the jump from it
SELECT *, dsn - expectedseq AS jump FROM (
  SELECT *, lag(nextseq, 1, 0) OVER (PARTITION BY trace_id, src ORDER BY timestamp, framenumber) AS expectedseq FROM (
    SELECT trace_id, framenumber, timestamp, src, srcport, dst, dstport, proto, framelen, tcpseq, tcpack, dsn, dack,
           dsn + framelen AS nextseq
    FROM sender_frames WHERE proto = 6 AND dsn IS NOT NULL AND dack IS NOT NULL))
