-- paths of the jobs first sent 100..200 s into each trace
WITH j0 AS {{journey}},
j AS (SELECT j0.*, t0 FROM j0 JOIN (SELECT trace_id, min(src_timestamp) AS t0 FROM j0 GROUP BY trace_id) z ON j0.trace_id = z.trace_id),
b AS (SELECT trace_id, min(jobid) AS sj, max(jobid) AS ej FROM j
      WHERE taskid = 1 AND src_timestamp >= t0 + 100.0 AND src_timestamp <= t0 + 200.0 GROUP BY trace_id),
sel AS (SELECT j.* FROM j JOIN b ON j.trace_id = b.trace_id WHERE sj < ej AND jobid BETWEEN sj AND ej)
SELECT trace_id, concat_ws(' ', 'src:', src, '->', dst) AS ip, tasknum AS pktnum, src_timestamp - t0 AS t FROM sel
UNION ALL
SELECT trace_id, concat_ws(' ', 'dst:', src, '->', dst), tasknum, dst_timestamp - t0 FROM sel WHERE dst_timestamp IS NOT NULL
