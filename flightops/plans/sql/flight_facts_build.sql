-- Monthly statistics per origin, destination and carrier from the clean feed.
WITH clean AS (
  SELECT leg_id, carrier_id, origin_id, dest_id, scheduled_departure, actual_departure,
         upper(trim(status)) AS status, reason_id, distance_km, recorded_at,
         CAST(year(scheduled_departure AT TIME ZONE 'UTC') AS INTEGER) AS year,
         CAST(month(scheduled_departure AT TIME ZONE 'UTC') AS INTEGER) AS month,
         CAST(floor((epoch_us(actual_departure) - epoch_us(scheduled_departure)) / 60000000.0) AS BIGINT) AS delay_minutes
  FROM (SELECT DISTINCT * FROM flight_legs)
  WHERE origin_id IS NOT NULL AND dest_id IS NOT NULL AND upper(trim(status)) IN ('FLOWN', 'CANCELLED')
)
SELECT year, month, origin_id, dest_id, carrier_id,
       COUNT(*) AS flights,
       COUNT(*) FILTER (WHERE status <> 'CANCELLED' AND delay_minutes > 5) AS delayed,
       COUNT(*) FILTER (WHERE status = 'CANCELLED') AS cancelled,
       CAST(COALESCE(SUM(delay_minutes) FILTER (WHERE status <> 'CANCELLED' AND delay_minutes > 5), 0) AS BIGINT) AS delay_minutes,
       COALESCE(SUM(distance_km), 0) AS scheduled_distance,
       COALESCE(SUM(distance_km) FILTER (WHERE status <> 'CANCELLED'), 0) AS flown_distance
FROM clean
GROUP BY year, month, origin_id, dest_id, carrier_id
