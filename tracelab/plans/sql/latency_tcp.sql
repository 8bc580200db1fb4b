-- plain TCP latency: groups by (trace, tcpseq, ports, length) matched on tcpseq only
WITH s AS (
  SELECT trace_id, tcpseq, srcport, dstport, framelen, min(timestamp) AS src_timestamp, min(dst) AS dst
  FROM sender_frames WHERE proto = 6 AND tcpseq IS NOT NULL AND tcpack IS NOT NULL
  GROUP BY trace_id, tcpseq, srcport, dstport, framelen),
r AS (
  SELECT trace_id, tcpseq, srcport, dstport, framelen, min(timestamp) AS dst_timestamp
  FROM receiver_frames WHERE proto = 6 AND tcpseq IS NOT NULL AND tcpack IS NOT NULL
  GROUP BY trace_id, tcpseq, srcport, dstport, framelen)
SELECT s.trace_id, s.tcpseq, src_timestamp, dst, s.framelen AS src_len, dst_timestamp, r.framelen AS dst_len,
       dst_timestamp - src_timestamp AS latency
FROM s JOIN r ON s.trace_id = r.trace_id AND s.tcpseq = r.tcpseq
WHERE dst_timestamp - src_timestamp > 0 AND dst_timestamp - src_timestamp < 10.0
