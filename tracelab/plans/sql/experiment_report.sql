-- per trace: size of its journey, path points, peaks of the sliding throughput without an end, mean packet gaps
WITH j AS MATERIALIZED {{journey}},
n AS (SELECT trace_id, count(DISTINCT jobid) AS jobs, count(DISTINCT tasknum) AS transmissions,
             count(DISTINCT CASE WHEN dst_timestamp IS NOT NULL THEN tasknum END) AS received,
             count(jobid) + count(CASE WHEN jobid IS NOT NULL THEN dst_timestamp END) AS path_points, min(src_timestamp) AS t0
      FROM j GROUP BY trace_id),
k AS (SELECT trace_id, framelen, CAST(floor((dst_timestamp - t0) * 1000000) AS BIGINT) AS u,
             row_number() OVER (PARTITION BY trace_id, jobid ORDER BY dst_timestamp, dst_framenumber, tasknum) = 1 AS good
      FROM j JOIN n USING (trace_id) WHERE dst_timestamp IS NOT NULL QUALIFY dst_timestamp >= t0),
w AS (SELECT trace_id, good, (u // 100000 - i) * 100000 AS s, sum(framelen) AS b FROM k, range(0, 10) t(i) WHERE u // 100000 >= i GROUP BY ALL),
p AS (SELECT trace_id, max(b) FILTER (good) AS g, max(b) FILTER (NOT good) AS r FROM w GROUP BY trace_id),
sg AS (SELECT trace_id, avg(ipt) AS m FROM {{interpacket_src}} GROUP BY trace_id),
dg AS (SELECT trace_id, avg(ipt) AS m FROM {{interpacket_dst}} GROUP BY trace_id),
c AS (SELECT trace_id, min(lower(regexp_replace(scheduler, '^\s+|\s+$', '', 'g'))) AS scheduler FROM traces GROUP BY trace_id)
SELECT n.trace_id, scheduler, jobs, transmissions, received, path_points, CAST(p.g AS DOUBLE) AS peak_goodput,
       CAST(p.r AS DOUBLE) AS peak_redundant, sg.m AS mean_src_gap, dg.m AS mean_dst_gap
FROM n LEFT JOIN p USING (trace_id) LEFT JOIN sg USING (trace_id) LEFT JOIN dg USING (trace_id) LEFT JOIN c USING (trace_id)
