-- per capture file: kind, lines, parsed, blank, comment, malformed
WITH acc AS (SELECT file, line_no FROM {{ingest_frame_captures}} UNION ALL SELECT file, line_no FROM {{ingest_tap_captures}}
             UNION ALL SELECT file, line_no FROM {{ingest_generator_logs}}),
c AS (SELECT l.file, l.line, a.line_no IS NOT NULL AS parsed FROM capture_lines l
      LEFT JOIN acc a ON a.file = l.file AND a.line_no = l.line_no)
SELECT file,
  CASE WHEN suffix(file, 'sender.tsv') OR suffix(file, 'receiver.tsv') THEN 'frames' WHEN suffix(file, 'tap.tsv') THEN 'tap'
       WHEN suffix(file, 'itg.log') THEN 'generator' END AS kind,
  count(*) AS lines, count(*) FILTER (WHERE parsed) AS parsed,
  count(*) FILTER (WHERE regexp_full_match(line, '\s*')) AS blank,
  count(*) FILTER (WHERE starts_with(line, '#')) AS comment,
  count(*) - count(*) FILTER (WHERE parsed) - count(*) FILTER (WHERE regexp_full_match(line, '\s*'))
    - count(*) FILTER (WHERE starts_with(line, '#')) AS malformed
FROM c GROUP BY file
