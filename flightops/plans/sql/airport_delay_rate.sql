-- Percentage of departures that left late per airport name, rounded half up to 2 places.
WITH s AS (
  SELECT a.airport_name, SUM(f.delayed) AS delayed, SUM(f.flights) AS flights
  FROM flight_facts f JOIN airports a ON f.origin_id = a.airport_id
  GROUP BY a.airport_name
)
SELECT airport_name,
       CASE WHEN flights <> 0 THEN CAST((2 * delayed * 10000 + flights) // (2 * flights) AS DOUBLE) / 100 END AS delay_pct
FROM s
