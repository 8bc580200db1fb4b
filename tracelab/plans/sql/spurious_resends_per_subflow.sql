-- Per trace and subflow (4-tuple): sequence numbers sent more than once, by the
-- number of distinct copies the receiver captured.
WITH tx AS (
    SELECT trace_id, src, srcport, dst, dstport, tcpseq, count(DISTINCT framenumber) AS sends
    FROM sender_frames
    WHERE proto = 6 AND framelen > 0 AND tcpseq IS NOT NULL
    GROUP BY trace_id, src, srcport, dst, dstport, tcpseq
), rx AS (
    SELECT trace_id, src, srcport, dst, dstport, tcpseq, count(DISTINCT framenumber) AS receptions
    FROM receiver_frames
    WHERE proto = 6 AND framelen > 0 AND tcpseq IS NOT NULL
    GROUP BY trace_id, src, srcport, dst, dstport, tcpseq
), joined AS (
    SELECT tx.trace_id, tx.src, tx.srcport, tx.dst, tx.dstport, coalesce(rx.receptions, 0) AS r
    FROM tx LEFT JOIN rx
      ON tx.trace_id = rx.trace_id AND tx.src IS NOT DISTINCT FROM rx.src
     AND tx.srcport IS NOT DISTINCT FROM rx.srcport AND tx.dst IS NOT DISTINCT FROM rx.dst
     AND tx.dstport IS NOT DISTINCT FROM rx.dstport AND tx.tcpseq = rx.tcpseq
    WHERE tx.sends > 1
)
SELECT trace_id, src, srcport, dst, dstport,
       count(*) AS resent_segments,
       count(*) FILTER (WHERE r > 1) AS spurious,
       count(*) FILTER (WHERE r = 1) AS repaired,
       count(*) FILTER (WHERE r = 0) AS unrecovered
FROM joined
GROUP BY trace_id, src, srcport, dst, dstport
