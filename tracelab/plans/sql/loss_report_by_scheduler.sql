-- the loss report with each trace's normalised scheduler
SELECT lower(trim(t.scheduler)) AS scheduler, l.* FROM {{loss_report}} l LEFT JOIN traces t ON t.trace_id = l.trace_id
