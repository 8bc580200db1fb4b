-- every line no ingest job accepts, judged by the job owning the file's ending
SELECT c.file, c.line_no, c.line FROM capture_lines c
WHERE NOT EXISTS (SELECT 1 FROM {{ingest_frame_captures}} a WHERE a.file = c.file AND a.line_no = c.line_no)
  AND NOT EXISTS (SELECT 1 FROM {{ingest_tap_captures}} a WHERE a.file = c.file AND a.line_no = c.line_no)
  AND NOT EXISTS (SELECT 1 FROM {{ingest_generator_logs}} a WHERE a.file = c.file AND a.line_no = c.line_no)
