-- Route totals plus each route's share of all flights, rounded half up to 4 places.
WITH r AS (
  SELECT o.city AS origin_city, o.country AS origin_country, d.city AS dest_city, d.country AS dest_country,
         SUM(f.delay_minutes) AS delay_minutes, SUM(f.cancelled) AS cancelled,
         SUM(f.delayed) AS delayed, SUM(f.flights) AS flights
  FROM flight_facts f
  JOIN airports o ON f.origin_id = o.airport_id
  JOIN airports d ON f.dest_id = d.airport_id
  GROUP BY ALL
), t AS (SELECT SUM(flights) AS total FROM flight_facts)
SELECT origin_city, origin_country, dest_city, dest_country,
       CAST(delay_minutes AS BIGINT) AS delay_minutes, CAST(cancelled AS BIGINT) AS cancelled,
       CAST(delayed AS BIGINT) AS delayed, CAST(flights AS BIGINT) AS flights,
       CASE WHEN total <> 0 THEN CAST((2 * flights * 1000000 + total) // (2 * total) AS DOUBLE) / 10000 END AS share_pct
FROM r, t
ORDER BY share_pct DESC NULLS LAST
