-- one row per (end, trace, frame number) of both captures; rows with equal keys are copies
SELECT DISTINCT 'sender' AS "end", * FROM sender_frames
UNION ALL
SELECT DISTINCT 'receiver' AS "end", * FROM receiver_frames
