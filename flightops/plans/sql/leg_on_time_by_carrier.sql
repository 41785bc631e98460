-- On-time departures per carrier with a five-minute tolerance.
WITH clean AS (
  SELECT leg_id, carrier_id, origin_id, dest_id, scheduled_departure, actual_departure,
         upper(trim(status)) AS status, reason_id, distance_km, recorded_at,
         CAST(year(scheduled_departure AT TIME ZONE 'UTC') AS INTEGER) AS year,
         CAST(month(scheduled_departure AT TIME ZONE 'UTC') AS INTEGER) AS month,
         CAST(floor((epoch_us(actual_departure) - epoch_us(scheduled_departure)) / 60000000.0) AS BIGINT) AS delay_minutes
  FROM (SELECT DISTINCT * FROM flight_legs)
  WHERE origin_id IS NOT NULL AND dest_id IS NOT NULL AND upper(trim(status)) IN ('FLOWN', 'CANCELLED')
), c AS (
  SELECT carrier_id, COUNT(*) AS legs,
         COUNT(*) FILTER (WHERE status = 'CANCELLED') AS cancelled,
         COUNT(*) FILTER (WHERE status = 'FLOWN' AND actual_departure IS NOT NULL) AS reported,
         COUNT(*) FILTER (WHERE status = 'FLOWN' AND actual_departure IS NOT NULL AND delay_minutes <= 5) AS on_time
  FROM clean GROUP BY carrier_id
)
SELECT *, CASE WHEN reported <> 0 THEN CAST((2 * on_time * 10000 + reported) // (2 * reported) AS DOUBLE) / 100 END AS on_time_pct
FROM c
