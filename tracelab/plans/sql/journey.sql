-- multipath journey: jobs by (dst, dsn), tasks per send, receptions by header
WITH s AS (SELECT * FROM sender_frames WHERE proto = 6 AND dsn IS NOT NULL),
rep AS (SELECT trace_id, dst, dsn, timestamp, framenumber FROM (
          SELECT *, row_number() OVER (PARTITION BY trace_id, dst, dsn ORDER BY timestamp, framenumber) AS rn
          FROM s WHERE dst IS NOT NULL) WHERE rn = 1),
jobs AS (SELECT trace_id, dst, dsn, row_number() OVER (PARTITION BY trace_id ORDER BY timestamp, framenumber) AS jobid FROM rep),
t1 AS (SELECT s.*, jobs.jobid FROM s LEFT JOIN jobs ON s.trace_id = jobs.trace_id AND s.dst = jobs.dst AND s.dsn = jobs.dsn),
t2 AS (SELECT *, row_number() OVER (PARTITION BY trace_id, jobid ORDER BY timestamp, framenumber) AS taskid FROM t1),
t AS (SELECT *, row_number() OVER (PARTITION BY trace_id ORDER BY jobid NULLS FIRST, taskid) AS tasknum FROM t2),
r AS (SELECT * FROM receiver_frames WHERE proto = 6 AND dsn IS NOT NULL)
SELECT t.trace_id, t.timestamp AS src_timestamp, t.src, t.srcport, t.dst, t.dstport, t.proto, t.framelen, t.tcpseq, t.tcpack,
       t.dsn, t.dack, t.jobid, t.taskid, t.tasknum, t.framenumber AS src_framenumber,
       r.timestamp AS dst_timestamp, r.framenumber AS dst_framenumber
FROM t LEFT JOIN r ON t.trace_id = r.trace_id AND t.dst = r.dst AND t.dstport = r.dstport AND t.dsn = r.dsn AND t.dack = r.dack AND t.tcpseq = r.tcpseq AND t.tcpack = r.tcpack
