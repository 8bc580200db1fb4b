-- valid catalogue rows with normalised scheduler
SELECT trace_id, kind, s AS scheduler, sender_node, server, started_at, notes, tags FROM (
  SELECT *, lower(trim(scheduler, ' ' || chr(9) || chr(10) || chr(13))) AS s FROM traces)
WHERE kind IN ('mptcp', 'tcp', 'tap', 'generator')
  AND ((kind = 'mptcp' AND s IN ('minrtt', 'roundrobin', 'redundant', 'blest')) OR (kind <> 'mptcp' AND s IS NULL))
