-- send and receive points of jobs 0..1500, time relative to the trace's first send
WITH j AS {{journey}},
sel AS (SELECT j.*, t0 FROM j JOIN (SELECT trace_id, min(src_timestamp) AS t0 FROM j GROUP BY trace_id) z
        ON j.trace_id = z.trace_id WHERE jobid BETWEEN 0 AND 1500)
SELECT trace_id, concat_ws(' ', 'src:', src, '->', dst) AS ip, tasknum AS pktnum, src_timestamp - t0 AS t FROM sel
UNION ALL
SELECT trace_id, concat_ws(' ', 'dst:', src, '->', dst), tasknum, dst_timestamp - t0 FROM sel WHERE dst_timestamp IS NOT NULL
