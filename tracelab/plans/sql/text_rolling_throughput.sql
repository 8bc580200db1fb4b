-- per run of paired capture files: 1 s windows sliding by 0.1 s over its journey's receptions
WITH j0 AS (
WITH fr AS (SELECT regexp_extract(file, '^(.*)/[^/]*$', 1) AS run, * FROM {{ingest_frame_captures}}),
paired AS (SELECT regexp_extract(file, '^(.*)/[^/]*$', 1) AS run FROM capture_lines GROUP BY 1
           HAVING bool_or(suffix(file, 'sender.tsv')) AND bool_or(suffix(file, 'receiver.tsv'))),
snd AS (SELECT * EXCLUDE (file, line_no) FROM fr WHERE suffix(file, 'sender.tsv') AND run IN (SELECT run FROM paired)),
rcv AS (SELECT * EXCLUDE (file, line_no) FROM fr WHERE suffix(file, 'receiver.tsv') AND run IN (SELECT run FROM paired)),
s AS (SELECT * FROM snd WHERE proto = 6 AND dsn IS NOT NULL),
rep AS (SELECT run, dst, dsn, timestamp, framenumber FROM (
          SELECT *, row_number() OVER (PARTITION BY run, dst, dsn ORDER BY timestamp, framenumber) AS rn
          FROM s WHERE dst IS NOT NULL) WHERE rn = 1),
jobs AS (SELECT run, dst, dsn, row_number() OVER (PARTITION BY run ORDER BY timestamp, framenumber) AS jobid FROM rep),
t1 AS (SELECT s.*, jobs.jobid FROM s LEFT JOIN jobs ON s.run = jobs.run AND s.dst = jobs.dst AND s.dsn = jobs.dsn),
t2 AS (SELECT *, row_number() OVER (PARTITION BY run, jobid ORDER BY timestamp, framenumber) AS taskid FROM t1),
t AS (SELECT *, row_number() OVER (PARTITION BY run ORDER BY jobid NULLS FIRST, taskid) AS tasknum FROM t2),
r AS (SELECT * FROM rcv WHERE proto = 6 AND dsn IS NOT NULL)
SELECT t.run, t.timestamp AS src_timestamp, t.src, t.srcport, t.dst, t.dstport, t.proto, t.framelen, t.tcpseq, t.tcpack,
       t.dsn, t.dack, t.jobid, t.taskid, t.tasknum, t.framenumber AS src_framenumber,
       r.timestamp AS dst_timestamp, r.framenumber AS dst_framenumber
FROM t LEFT JOIN r ON t.run = r.run AND t.dst = r.dst AND t.dstport = r.dstport AND t.dsn = r.dsn AND t.dack = r.dack AND t.tcpseq = r.tcpseq AND t.tcpack = r.tcpack
),
z AS (SELECT run, min(src_timestamp) AS t0 FROM j0 GROUP BY run),
rx AS (SELECT j0.*, t0, row_number() OVER (PARTITION BY j0.run, jobid ORDER BY dst_timestamp, dst_framenumber, tasknum) AS rxnum
       FROM j0 JOIN z ON j0.run = z.run WHERE dst_timestamp IS NOT NULL),
k AS (SELECT run, CASE WHEN rxnum = 1 THEN 'throughput' ELSE 'redundant' END AS title, framelen,
             dst_timestamp - t0 AS x, CAST(floor((dst_timestamp - t0) * 1000000) AS BIGINT) AS u
      FROM rx WHERE dst_timestamp >= t0 + 0.0 AND dst_timestamp <= t0 + 600.0)
, ws AS (SELECT run, title, framelen, (u // 100000 - kk) * 100000 AS s, u FROM k, range(0, 10) t(kk)),
agg AS (SELECT run, title, s, sum(framelen) AS b, count(*) AS c FROM ws WHERE u >= s AND u < s + 1000000 AND s >= 0
        GROUP BY run, title, s)
SELECT run, title, s / 1000000.0 AS x, CAST(b AS DOUBLE) / 1.0 AS y, c AS pktcount FROM agg
