-- Each route's rank by flights and cumulative share of all flights, busiest first.
WITH r AS (
  SELECT o.city AS origin_city, o.country AS origin_country, d.city AS dest_city, d.country AS dest_country,
         SUM(f.flights) AS flights
  FROM flight_facts f
  JOIN airports o ON f.origin_id = o.airport_id
  JOIN airports d ON f.dest_id = d.airport_id
  GROUP BY ALL
), c AS (
  SELECT *, RANK() OVER (ORDER BY flights DESC) AS flights_rank,
         SUM(flights) OVER (ORDER BY flights DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_flights
  FROM r WHERE flights IS NOT NULL
), t AS (SELECT SUM(flights) AS total FROM flight_facts)
SELECT origin_city, origin_country, dest_city, dest_country, CAST(flights AS BIGINT) AS flights,
       CAST(flights_rank AS BIGINT) AS flights_rank, CAST(cum_flights AS BIGINT) AS cum_flights,
       CASE WHEN total <> 0 THEN CAST((2 * cum_flights * 1000000 + total) // (2 * total) AS DOUBLE) / 10000 END AS cum_share_pct
FROM c, t
