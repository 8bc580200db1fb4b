-- paths of jobs 0..1500 of traces with a scheduler, labelled by it
WITH j AS {{journey}},
sel AS (SELECT j.*, t0, lower(trim(tr.scheduler)) AS scheduler FROM j
        JOIN (SELECT trace_id, min(src_timestamp) AS t0 FROM j GROUP BY trace_id) z ON j.trace_id = z.trace_id
        JOIN traces tr ON tr.trace_id = j.trace_id
        WHERE jobid BETWEEN 0 AND 1500 AND tr.scheduler IS NOT NULL)
SELECT scheduler, trace_id, concat_ws(' ', 'src:', src, '->', dst) AS ip, tasknum AS pktnum, src_timestamp - t0 AS t FROM sel
UNION ALL
SELECT scheduler, trace_id, concat_ws(' ', 'dst:', src, '->', dst), tasknum, dst_timestamp - t0 FROM sel WHERE dst_timestamp IS NOT NULL
