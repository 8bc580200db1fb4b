-- per generator flow: distinct packets received, duplicates, expected (largest number), lost, loss ratio
SELECT trace_id, count(DISTINCT framenumber) AS received, count(*) - count(DISTINCT framenumber) AS duplicates,
       max(framenumber) AS expected, max(framenumber) - count(DISTINCT framenumber) AS lost,
       CAST(max(framenumber) - count(DISTINCT framenumber) AS DOUBLE) / max(framenumber) AS loss_ratio
FROM generator_log GROUP BY trace_id
