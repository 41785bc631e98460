-- Flights, delay and cancellation rates and minutes per flight per known carrier.
WITH s AS (
  SELECT c.carrier_id, c.carrier_name, SUM(f.flights) AS flights, SUM(f.delayed) AS delayed,
         SUM(f.cancelled) AS cancelled, SUM(f.delay_minutes) AS delay_minutes
  FROM flight_facts f JOIN carriers c ON f.carrier_id = c.carrier_id GROUP BY ALL
)
SELECT carrier_id, carrier_name, CAST(flights AS BIGINT) AS flights, CAST(delayed AS BIGINT) AS delayed,
       CAST(cancelled AS BIGINT) AS cancelled, CAST(delay_minutes AS BIGINT) AS delay_minutes,
       CASE WHEN flights <> 0 THEN CAST((2 * CAST(delayed AS HUGEINT) * 10000 + flights) // (2 * flights) AS DOUBLE) / 100 END AS delay_pct, CASE WHEN flights <> 0 THEN CAST((2 * CAST(cancelled AS HUGEINT) * 10000 + flights) // (2 * flights) AS DOUBLE) / 100 END AS cancel_pct,
       CASE WHEN flights <> 0 THEN CAST((2 * CAST(delay_minutes AS HUGEINT) * 100 + flights) // (2 * flights) AS DOUBLE) / 100 END AS minutes_per_flight
FROM s
