-- per tap run and sequence number: latency and its rank in sequence order
SELECT trace_id, tcpseq, min(timestamp) FILTER (WHERE cap = 3) - min(timestamp) FILTER (WHERE cap = 0) AS latency,
       row_number() OVER (PARTITION BY trace_id ORDER BY tcpseq) AS packetnum
FROM tap_frames WHERE tcpseq IS NOT NULL GROUP BY trace_id, tcpseq
