-- The ten airport names with the highest share of delayed departures.
WITH s AS (
  SELECT a.airport_name, SUM(f.delayed) AS delayed, SUM(f.flights) AS flights
  FROM flight_facts f JOIN airports a ON f.origin_id = a.airport_id
  GROUP BY a.airport_name
), p AS (
  SELECT airport_name,
         CASE WHEN flights <> 0 THEN CAST((2 * delayed * 10000 + flights) // (2 * flights) AS DOUBLE) / 100 END AS delay_pct
  FROM s
)
SELECT airport_name, delay_pct FROM p ORDER BY delay_pct DESC NULLS LAST, airport_name NULLS LAST LIMIT 10
