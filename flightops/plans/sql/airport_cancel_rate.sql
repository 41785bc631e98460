-- Percentage of departures cancelled per airport id, rounded half up to 2 places.
WITH s AS (
  SELECT a.airport_id, a.airport_name, SUM(f.cancelled) AS cancelled, SUM(f.flights) AS flights
  FROM flight_facts f JOIN airports a ON f.origin_id = a.airport_id
  GROUP BY a.airport_id, a.airport_name
)
SELECT airport_id, airport_name,
       CASE WHEN flights <> 0 THEN CAST((2 * cancelled * 10000 + flights) // (2 * flights) AS DOUBLE) / 100 END AS cancel_pct
FROM s
