-- per trace, bytes of first receptions and of redundant receptions
WITH rx AS (SELECT *, row_number() OVER (PARTITION BY trace_id, jobid ORDER BY dst_timestamp, dst_framenumber, tasknum) AS rxnum
            FROM {{journey}} WHERE dst_timestamp IS NOT NULL)
SELECT trace_id, sum(framelen) FILTER (WHERE rxnum = 1) AS first_bytes, coalesce(sum(framelen) FILTER (WHERE rxnum > 1), 0) AS redundant_bytes,
       CASE WHEN coalesce(sum(framelen), 0) = 0 THEN NULL
            ELSE CAST(coalesce(sum(framelen) FILTER (WHERE rxnum > 1), 0) AS DOUBLE) / sum(framelen) END AS redundant_share
FROM rx GROUP BY trace_id
