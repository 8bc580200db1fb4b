-- Segments sent and received on both the long and the short path: latency per
-- path (first reception minus first send on it) and the gaps between the paths.
WITH tagged_tx AS (
    SELECT f.trace_id, f.dsn, f.timestamp, h.role
    FROM sender_frames f JOIN testbed_hosts h ON f.src = h.address
    WHERE f.proto = 6 AND f.framelen > 0 AND f.dsn IS NOT NULL
), tagged_rx AS (
    SELECT f.trace_id, f.dsn, f.timestamp, h.role
    FROM receiver_frames f JOIN testbed_hosts h ON f.src = h.address
    WHERE f.proto = 6 AND f.framelen > 0 AND f.dsn IS NOT NULL
), tx AS (
    SELECT trace_id, dsn,
           min(timestamp) FILTER (WHERE role = 'long') AS tx_long,
           min(timestamp) FILTER (WHERE role = 'short') AS tx_short
    FROM tagged_tx GROUP BY trace_id, dsn
), rx AS (
    SELECT trace_id, dsn,
           min(timestamp) FILTER (WHERE role = 'long') AS rx_long,
           min(timestamp) FILTER (WHERE role = 'short') AS rx_short
    FROM tagged_rx GROUP BY trace_id, dsn
)
SELECT tx.trace_id, tx.dsn, tx_long, rx_long, tx_short, rx_short,
       rx_long - tx_long AS latency_long,
       rx_short - tx_short AS latency_short,
       (rx_long - tx_long) - (rx_short - tx_short) AS path_gap,
       rx_long - rx_short AS arrival_gap
FROM tx JOIN rx ON tx.trace_id = rx.trace_id AND tx.dsn = rx.dsn
WHERE tx_long IS NOT NULL AND tx_short IS NOT NULL AND rx_long IS NOT NULL AND rx_short IS NOT NULL
