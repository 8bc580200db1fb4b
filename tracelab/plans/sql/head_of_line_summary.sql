-- Per trace: received segments, those that waited for an earlier one, and the wait.
SELECT trace_id,
       count(*) AS segments,
       count(*) FILTER (WHERE hol_delay > 0) AS blocked_segments,
       count(*) FILTER (WHERE hol_delay > 0) / count(*) AS blocked_share,
       avg(hol_delay) AS mean_hol_delay,
       max(hol_delay) AS max_hol_delay
FROM {{head_of_line_delay}}
GROUP BY trace_id
