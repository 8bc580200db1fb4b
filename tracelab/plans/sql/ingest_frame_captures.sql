-- typed frames of well-formed sender/receiver capture lines: 12 tab-separated fields, NULL or empty numbers are null
SELECT file, line_no, framenumber, timestamp, src, srcport, dst, dstport, proto, framelen, tcpseq, tcpack, dsn, dack FROM (
  SELECT file, line_no,
    CASE WHEN f[1] = 'NULL' OR f[1] = '' THEN NULL ELSE CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END END AS framenumber,
    CASE WHEN f[2] = 'NULL' OR f[2] = '' THEN NULL ELSE CASE WHEN regexp_full_match(f[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[2] AS DOUBLE) END END AS timestamp,
    CASE WHEN f[3] = 'NULL' THEN NULL ELSE f[3] END AS src,
    CASE WHEN f[4] = 'NULL' OR f[4] = '' THEN NULL ELSE CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END END AS srcport,
    CASE WHEN f[5] = 'NULL' THEN NULL ELSE f[5] END AS dst,
    CASE WHEN f[6] = 'NULL' OR f[6] = '' THEN NULL ELSE CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END END AS dstport,
    CASE WHEN f[7] = 'NULL' OR f[7] = '' THEN NULL ELSE CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS INTEGER) END END AS proto,
    CASE WHEN f[8] = 'NULL' OR f[8] = '' THEN NULL ELSE CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END END AS framelen,
    CASE WHEN f[9] = 'NULL' OR f[9] = '' THEN NULL ELSE CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END END AS tcpseq,
    CASE WHEN f[10] = 'NULL' OR f[10] = '' THEN NULL ELSE CASE WHEN regexp_full_match(f[10], '[+-]?[0-9]+') THEN TRY_CAST(f[10] AS INTEGER) END END AS tcpack,
    CASE WHEN f[11] = 'NULL' OR f[11] = '' THEN NULL ELSE CASE WHEN regexp_full_match(f[11], '[+-]?[0-9]+') THEN TRY_CAST(f[11] AS BIGINT) END END AS dsn,
    CASE WHEN f[12] = 'NULL' OR f[12] = '' THEN NULL ELSE CASE WHEN regexp_full_match(f[12], '[+-]?[0-9]+') THEN TRY_CAST(f[12] AS BIGINT) END END AS dack,
    coalesce(len(f) = 12, false)
    AND coalesce((f[1] = 'NULL' OR f[1] = '' OR (CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END) IS NOT NULL), false)
    AND coalesce((f[2] = 'NULL' OR f[2] = '' OR (CASE WHEN regexp_full_match(f[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[2] AS DOUBLE) END) IS NOT NULL), false)
    AND coalesce(true, false)
    AND coalesce((f[4] = 'NULL' OR f[4] = '' OR (CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END) IS NOT NULL), false)
    AND coalesce(true, false)
    AND coalesce((f[6] = 'NULL' OR f[6] = '' OR (CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END) IS NOT NULL), false)
    AND coalesce((f[7] = 'NULL' OR f[7] = '' OR (CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS INTEGER) END) IS NOT NULL), false)
    AND coalesce((f[8] = 'NULL' OR f[8] = '' OR (CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END) IS NOT NULL), false)
    AND coalesce((f[9] = 'NULL' OR f[9] = '' OR (CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END) IS NOT NULL), false)
    AND coalesce((f[10] = 'NULL' OR f[10] = '' OR (CASE WHEN regexp_full_match(f[10], '[+-]?[0-9]+') THEN TRY_CAST(f[10] AS INTEGER) END) IS NOT NULL), false)
    AND coalesce((f[11] = 'NULL' OR f[11] = '' OR (CASE WHEN regexp_full_match(f[11], '[+-]?[0-9]+') THEN TRY_CAST(f[11] AS BIGINT) END) IS NOT NULL), false)
    AND coalesce((f[12] = 'NULL' OR f[12] = '' OR (CASE WHEN regexp_full_match(f[12], '[+-]?[0-9]+') THEN TRY_CAST(f[12] AS BIGINT) END) IS NOT NULL), false) AS ok
  FROM (SELECT file, line_no, line, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM capture_lines WHERE suffix(file, 'sender.tsv') OR suffix(file, 'receiver.tsv')))
WHERE ok AND framenumber IS NOT NULL AND src IS NOT NULL AND srcport IS NOT NULL AND dstport IS NOT NULL
