-- careful multipath latency: first reception per (trace, dst, dsn) kept once per sender row with an equal header
WITH s AS (SELECT * FROM sender_frames WHERE proto = 6 AND dsn IS NOT NULL),
agg AS (SELECT trace_id, dsn, min(timestamp) AS src_timestamp, min(dst) AS dst, min(framelen) AS src_len
        FROM s GROUP BY trace_id, dsn),
fr AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trace_id, dst, dsn ORDER BY timestamp, framenumber) AS rn
    FROM receiver_frames WHERE proto = 6 AND dsn IS NOT NULL) WHERE rn = 1),
m AS (
  SELECT fr.trace_id, fr.dsn, fr.timestamp AS dst_timestamp, fr.framelen AS dst_len
  FROM fr JOIN s ON fr.trace_id = s.trace_id AND fr.dsn = s.dsn AND fr.src = s.src AND fr.srcport = s.srcport
    AND fr.dst = s.dst AND fr.dstport = s.dstport AND fr.tcpseq = s.tcpseq AND fr.tcpack = s.tcpack)
SELECT m.trace_id, m.dsn, src_timestamp, dst, src_len, dst_timestamp, dst_len, dst_timestamp - src_timestamp AS latency
FROM m JOIN agg ON m.trace_id = agg.trace_id AND m.dsn = agg.dsn
