-- every tap frame with its sequence number's first port-3 minus first port-0 time
WITH l AS (SELECT trace_id, tcpseq, min(timestamp) FILTER (WHERE cap = 3) - min(timestamp) FILTER (WHERE cap = 0) AS latency
           FROM tap_frames WHERE tcpseq IS NOT NULL GROUP BY trace_id, tcpseq)
SELECT f.*, l.latency FROM tap_frames f LEFT JOIN l ON f.trace_id = l.trace_id AND f.tcpseq = l.tcpseq
