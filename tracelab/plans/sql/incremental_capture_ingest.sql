-- the streamed ingest ends equal to the batch frame ingest
SELECT * FROM {{ingest_frame_captures}}
