-- paths of the jobs of 100..200 s ending before the first job with activity past 200 s
WITH j0 AS {{journey}},
j AS (SELECT j0.*, t0 FROM j0 JOIN (SELECT trace_id, min(src_timestamp) AS t0 FROM j0 GROUP BY trace_id) z ON j0.trace_id = z.trace_id),
s AS (SELECT trace_id, min(jobid) AS sj FROM j
      WHERE taskid = 1 AND src_timestamp >= t0 + 100.0 AND src_timestamp <= t0 + 200.0 GROUP BY trace_id),
e AS (SELECT trace_id, coalesce(min(jobid) FILTER (WHERE greatest(src_timestamp, coalesce(dst_timestamp, src_timestamp)) > t0 + 200.0) - 1,
                                max(jobid)) AS ej FROM j GROUP BY trace_id),
sel AS (SELECT j.* FROM j JOIN s ON j.trace_id = s.trace_id JOIN e ON j.trace_id = e.trace_id
        WHERE sj IS NOT NULL AND sj < ej AND jobid BETWEEN sj AND ej)
SELECT trace_id, concat_ws(' ', 'src:', src, '->', dst) AS ip, tasknum AS pktnum, src_timestamp - t0 AS t FROM sel
UNION ALL
SELECT trace_id, concat_ws(' ', 'dst:', src, '->', dst), tasknum, dst_timestamp - t0 FROM sel WHERE dst_timestamp IS NOT NULL
