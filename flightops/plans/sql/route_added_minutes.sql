-- The ten most delayed routes with delay minutes averaged over all their flights.
WITH r AS (
  SELECT o.city AS origin_city, o.country AS origin_country, d.city AS dest_city, d.country AS dest_country,
         SUM(f.delayed) AS delayed, SUM(f.delay_minutes) AS delay_minutes, SUM(f.flights) AS flights
  FROM flight_facts f
  JOIN airports o ON f.origin_id = o.airport_id
  JOIN airports d ON f.dest_id = d.airport_id
  GROUP BY ALL
)
SELECT origin_city, origin_country, dest_city, dest_country, CAST(delayed AS BIGINT) AS delayed,
       CASE WHEN flights <> 0 THEN CAST((2 * delay_minutes * 100 + flights) // (2 * flights) AS DOUBLE) / 100 END AS minutes_per_flight
FROM r
ORDER BY delayed DESC NULLS LAST, origin_city NULLS LAST, origin_country NULLS LAST, dest_city NULLS LAST, dest_country NULLS LAST
LIMIT 10
