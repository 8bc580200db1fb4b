-- per tap run: sent, received, never received, retransmitted sequence numbers and the most in flight
WITH q AS (SELECT trace_id, tcpseq, count(*) FILTER (WHERE cap = 0) AS sends, count(*) FILTER (WHERE cap = 3) AS recvs
           FROM tap_frames WHERE tcpseq IS NOT NULL GROUP BY trace_id, tcpseq),
c AS (SELECT trace_id, count(*) FILTER (WHERE sends > 0) AS sent, count(*) FILTER (WHERE recvs > 0) AS received,
             count(*) FILTER (WHERE sends > 0 AND recvs = 0) AS never_received, count(*) FILTER (WHERE sends > 1) AS retransmitted
      FROM q GROUP BY trace_id),
m AS (SELECT trace_id, max(inflight) AS max_inflight FROM {{packets_in_flight}} GROUP BY trace_id)
SELECT m.trace_id, coalesce(sent, 0) AS sent, coalesce(received, 0) AS received, coalesce(never_received, 0) AS never_received,
       coalesce(retransmitted, 0) AS retransmitted, max_inflight
FROM m LEFT JOIN c ON c.trace_id = m.trace_id
