-- per mptcp/tcp trace: segments sent and received, bytes delivered once, first send, last reception, goodput
WITH k AS (SELECT trace_id, kind FROM traces WHERE kind IN ('mptcp', 'tcp')),
s AS (SELECT f.trace_id, k.kind, CASE WHEN k.kind = 'mptcp' THEN f.dsn ELSE CAST(f.tcpseq AS BIGINT) END AS seg, f.timestamp
      FROM sender_frames f JOIN k ON f.trace_id = k.trace_id WHERE f.proto = 6 AND f.framelen > 0),
r AS (SELECT f.trace_id, CASE WHEN k.kind = 'mptcp' THEN f.dsn ELSE CAST(f.tcpseq AS BIGINT) END AS seg, f.timestamp, f.framelen
      FROM receiver_frames f JOIN k ON f.trace_id = k.trace_id WHERE f.proto = 6 AND f.framelen > 0),
sent AS (SELECT trace_id, any_value(kind) AS kind, count(DISTINCT seg) AS segments_sent, min(timestamp) AS first_send
         FROM s WHERE seg IS NOT NULL GROUP BY trace_id),
rseg AS (SELECT trace_id, seg, min(framelen) AS len FROM r WHERE seg IS NOT NULL GROUP BY trace_id, seg),
got AS (SELECT rseg.trace_id, count(*) AS segments_received, sum(len) AS bytes FROM rseg
        WHERE (trace_id, seg) IN (SELECT trace_id, seg FROM s WHERE seg IS NOT NULL) GROUP BY rseg.trace_id),
last AS (SELECT trace_id, max(timestamp) AS last_receive FROM r WHERE seg IS NOT NULL GROUP BY trace_id)
SELECT sent.trace_id, kind, segments_sent, coalesce(segments_received, 0) AS segments_received, coalesce(bytes, 0) AS bytes,
       first_send, last_receive,
       CASE WHEN last_receive - first_send > 0 THEN coalesce(bytes, 0) / (last_receive - first_send) END AS goodput
FROM sent LEFT JOIN got ON got.trace_id = sent.trace_id LEFT JOIN last ON last.trace_id = sent.trace_id
