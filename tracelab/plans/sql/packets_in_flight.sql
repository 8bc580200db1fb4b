-- every tap frame: +1 first sight at port 0, -1 first sight at port 3, running sum over the run's time
WITH c AS (
  SELECT *, CAST(CASE WHEN rn = 1 AND cap = 0 THEN 1 WHEN rn = 1 AND cap = 3 THEN -1 ELSE 0 END AS INTEGER) AS change FROM (
    SELECT *, row_number() OVER (PARTITION BY trace_id, tcpseq, cap ORDER BY timestamp, framenumber) AS rn FROM tap_frames))
SELECT trace_id, framenumber, timestamp, cap, src, srcport, dst, dstport, proto, framelen, tcpseq, tcpack, change,
       sum(change) OVER (PARTITION BY trace_id ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS inflight
FROM c
