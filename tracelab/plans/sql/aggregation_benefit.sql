-- goodput beyond the best path, as a share of what the other paths could add
WITH p AS (SELECT DISTINCT trace_id, src FROM sender_frames WHERE proto = 6 AND framelen > 0 AND dsn IS NOT NULL),
r AS (SELECT trace_id, count(*) AS paths, max(rate_mbps) AS best_mbps, sum(rate_mbps) AS total_mbps
      FROM p JOIN testbed_hosts ON address = src WHERE role IN ('long', 'short') AND rate_mbps > 0 GROUP BY trace_id HAVING count(*) > 1),
g AS (SELECT trace_id, goodput * 8 / 1000000 AS goodput_mbps FROM {{goodput_per_trace}})
SELECT r.trace_id, lower(trim(scheduler, E' \t\n\r')) AS scheduler, paths, best_mbps, total_mbps, goodput_mbps,
       CASE WHEN goodput_mbps >= best_mbps THEN (goodput_mbps - best_mbps) / (total_mbps - best_mbps)
            ELSE (goodput_mbps - best_mbps) / best_mbps END AS benefit
FROM r JOIN traces ON traces.trace_id = r.trace_id AND kind = 'mptcp' LEFT JOIN g ON g.trace_id = r.trace_id
