-- Each carrier's three busiest city routes by scheduled flights.
WITH r AS (
  SELECT f.carrier_id, o.city AS origin_city, o.country AS origin_country, d.city AS dest_city, d.country AS dest_country,
         SUM(f.flights) AS flights
  FROM flight_facts f
  JOIN airports o ON f.origin_id = o.airport_id
  JOIN airports d ON f.dest_id = d.airport_id
  GROUP BY ALL
), k AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY carrier_id ORDER BY flights DESC, origin_city NULLS LAST,
         origin_country NULLS LAST, dest_city NULLS LAST, dest_country NULLS LAST) AS route_rank
  FROM r WHERE flights IS NOT NULL
)
SELECT carrier_id, CAST(route_rank AS INTEGER) AS route_rank, origin_city, origin_country, dest_city, dest_country,
       CAST(flights AS BIGINT) AS flights
FROM k WHERE route_rank <= 3
