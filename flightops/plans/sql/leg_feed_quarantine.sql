-- Distinct rejected feed rows with the first rule each breaks.
SELECT leg_id, origin_id, dest_id, status,
       CASE WHEN origin_id IS NULL THEN 'null_origin'
            WHEN dest_id IS NULL THEN 'null_dest'
            ELSE 'bad_status' END AS reject_reason
FROM (SELECT DISTINCT * FROM flight_legs)
WHERE origin_id IS NULL OR dest_id IS NULL OR status IS NULL OR upper(trim(status)) NOT IN ('FLOWN', 'CANCELLED')
