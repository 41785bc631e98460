-- Arrival punctuality per carrier with a fifteen-minute tolerance.
WITH clean AS (
  SELECT DISTINCT * FROM flight_legs
  WHERE origin_id IS NOT NULL AND dest_id IS NOT NULL AND upper(trim(status)) IN ('FLOWN', 'CANCELLED')
), a AS (
  SELECT carrier_id,
         CAST(floor((epoch_us(actual_arrival) - epoch_us(scheduled_arrival)) / 60000000.0) AS BIGINT) AS delay
  FROM clean WHERE upper(trim(status)) = 'FLOWN' AND actual_arrival IS NOT NULL
), c AS (
  SELECT carrier_id, COUNT(*) AS reported, COUNT(*) FILTER (WHERE delay <= 15) AS on_time, AVG(delay) AS mean_arrival_delay
  FROM a GROUP BY carrier_id
)
SELECT carrier_id, reported, on_time,
       CASE WHEN reported <> 0 THEN CAST((2 * on_time * 10000 + reported) // (2 * reported) AS DOUBLE) / 100 END AS on_time_pct,
       mean_arrival_delay
FROM c
