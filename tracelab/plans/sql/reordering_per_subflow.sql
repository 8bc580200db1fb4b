-- Per trace and subflow (4-tuple): receptions whose tcpseq is below the largest
-- tcpseq received earlier on the subflow, split by how often that tcpseq was sent.
WITH rx AS (
    SELECT DISTINCT trace_id, framenumber, timestamp, src, srcport, dst, dstport, tcpseq
    FROM receiver_frames
    WHERE proto = 6 AND framelen > 0 AND tcpseq IS NOT NULL
), tx AS (
    SELECT trace_id, src, srcport, dst, dstport, tcpseq, count(DISTINCT framenumber) AS sends
    FROM sender_frames
    WHERE proto = 6 AND framelen > 0 AND tcpseq IS NOT NULL
    GROUP BY trace_id, src, srcport, dst, dstport, tcpseq
), ordered AS (
    SELECT *,
           max(tcpseq) OVER (PARTITION BY trace_id, src, srcport, dst, dstport
                             ORDER BY timestamp, framenumber
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM rx
), flagged AS (
    SELECT o.*, coalesce(tx.sends, 1) > 1 AS resent, o.tcpseq < o.prior_max AS behind
    FROM ordered o
    LEFT JOIN tx
      ON o.trace_id = tx.trace_id AND o.src IS NOT DISTINCT FROM tx.src
     AND o.srcport IS NOT DISTINCT FROM tx.srcport AND o.dst IS NOT DISTINCT FROM tx.dst
     AND o.dstport IS NOT DISTINCT FROM tx.dstport AND o.tcpseq = tx.tcpseq
)
SELECT trace_id, src, srcport, dst, dstport,
       count(*) AS receptions,
       count(*) FILTER (WHERE behind) AS out_of_order,
       count(*) FILTER (WHERE behind AND NOT resent) AS reordered,
       count(*) FILTER (WHERE behind AND resent) AS retransmitted,
       max(prior_max - tcpseq) FILTER (WHERE behind AND NOT resent) AS max_reorder_depth
FROM flagged
GROUP BY trace_id, src, srcport, dst, dstport
