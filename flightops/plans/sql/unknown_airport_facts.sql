-- Fact rows whose origin or destination names no airport, with the unknown end.
SELECT f.*, CASE WHEN o.airport_id IS NULL AND d.airport_id IS NULL THEN 'both'
                 WHEN o.airport_id IS NULL THEN 'origin' ELSE 'dest' END AS unknown_end
FROM flight_facts f
LEFT JOIN airports o ON f.origin_id = o.airport_id
LEFT JOIN airports d ON f.dest_id = d.airport_id
WHERE o.airport_id IS NULL OR d.airport_id IS NULL
