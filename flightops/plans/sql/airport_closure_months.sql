-- Origin airports and months in which every scheduled departure was cancelled.
WITH clean AS (
  SELECT leg_id, carrier_id, origin_id, dest_id, scheduled_departure, actual_departure,
         upper(trim(status)) AS status, reason_id, distance_km, recorded_at,
         CAST(year(scheduled_departure AT TIME ZONE 'UTC') AS INTEGER) AS year,
         CAST(month(scheduled_departure AT TIME ZONE 'UTC') AS INTEGER) AS month,
         CAST(floor((epoch_us(actual_departure) - epoch_us(scheduled_departure)) / 60000000.0) AS BIGINT) AS delay_minutes
  FROM (SELECT DISTINCT * FROM flight_legs)
  WHERE origin_id IS NOT NULL AND dest_id IS NOT NULL AND upper(trim(status)) IN ('FLOWN', 'CANCELLED')
)
SELECT origin_id AS airport_id, year, month, COUNT(*) AS scheduled
FROM clean GROUP BY origin_id, year, month
HAVING COUNT(*) FILTER (WHERE status = 'CANCELLED') = COUNT(*)
