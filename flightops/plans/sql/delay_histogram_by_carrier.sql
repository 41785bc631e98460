-- Reported departures per carrier and delay band.
WITH clean AS (
  SELECT leg_id, carrier_id, origin_id, dest_id, scheduled_departure, actual_departure,
         upper(trim(status)) AS status, reason_id, distance_km, recorded_at,
         CAST(year(scheduled_departure AT TIME ZONE 'UTC') AS INTEGER) AS year,
         CAST(month(scheduled_departure AT TIME ZONE 'UTC') AS INTEGER) AS month,
         CAST(floor((epoch_us(actual_departure) - epoch_us(scheduled_departure)) / 60000000.0) AS BIGINT) AS delay_minutes
  FROM (SELECT DISTINCT * FROM flight_legs)
  WHERE origin_id IS NOT NULL AND dest_id IS NOT NULL AND upper(trim(status)) IN ('FLOWN', 'CANCELLED')
)
SELECT carrier_id,
       CASE WHEN delay_minutes < 0 THEN 'early' WHEN delay_minutes <= 5 THEN '0-5'
            WHEN delay_minutes <= 15 THEN '6-15' WHEN delay_minutes <= 30 THEN '16-30'
            WHEN delay_minutes <= 60 THEN '31-60' WHEN delay_minutes <= 120 THEN '61-120'
            ELSE 'over_120' END AS band,
       COUNT(*) AS legs
FROM clean WHERE status = 'FLOWN' AND actual_departure IS NOT NULL
GROUP BY 1, 2
