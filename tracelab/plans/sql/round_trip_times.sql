-- data frames sent once, joined to the earliest covering acknowledgement of the opposite direction
WITH f AS (SELECT DISTINCT * FROM sender_frames WHERE proto = 6),
d AS (SELECT * FROM f WHERE framelen > 0 AND tcpseq IS NOT NULL AND dst IS NOT NULL
      QUALIFY count(*) OVER (PARTITION BY trace_id, src, srcport, dst, dstport, tcpseq) = 1)
SELECT *, ack_timestamp - timestamp AS rtt FROM (
  SELECT d.trace_id, d.framenumber, d.timestamp, d.src, d.srcport, d.dst, d.dstport, d.tcpseq, d.framelen, min(a.timestamp) AS ack_timestamp
  FROM d JOIN f a ON a.trace_id = d.trace_id AND a.src = d.dst AND a.srcport = d.dstport AND a.dst = d.src AND a.dstport = d.srcport
                 AND a.tcpack >= d.tcpseq + d.framelen
  GROUP BY ALL)
WHERE ack_timestamp > timestamp
