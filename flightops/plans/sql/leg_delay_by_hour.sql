-- Reported departures, delayed ones and their mean delay per scheduled UTC hour.
WITH clean AS (
  SELECT leg_id, carrier_id, origin_id, dest_id, scheduled_departure, actual_departure,
         upper(trim(status)) AS status, reason_id, distance_km, recorded_at,
         CAST(year(scheduled_departure AT TIME ZONE 'UTC') AS INTEGER) AS year,
         CAST(month(scheduled_departure AT TIME ZONE 'UTC') AS INTEGER) AS month,
         CAST(floor((epoch_us(actual_departure) - epoch_us(scheduled_departure)) / 60000000.0) AS BIGINT) AS delay_minutes
  FROM (SELECT DISTINCT * FROM flight_legs)
  WHERE origin_id IS NOT NULL AND dest_id IS NOT NULL AND upper(trim(status)) IN ('FLOWN', 'CANCELLED')
), h AS (
  SELECT CAST(hour(scheduled_departure AT TIME ZONE 'UTC') AS INTEGER) AS hour, COUNT(*) AS reported,
         COUNT(*) FILTER (WHERE delay_minutes > 5) AS delayed,
         AVG(delay_minutes) FILTER (WHERE delay_minutes > 5) AS mean_delay_of_delayed
  FROM clean WHERE status = 'FLOWN' AND actual_departure IS NOT NULL GROUP BY 1
)
SELECT hour, reported, delayed,
       CASE WHEN reported <> 0 THEN CAST((2 * delayed * 10000 + reported) // (2 * reported) AS DOUBLE) / 100 END AS delayed_pct,
       mean_delay_of_delayed
FROM h
