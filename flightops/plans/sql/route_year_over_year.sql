-- Yearly flights per route with the change against the previous year.
WITH y AS (
  SELECT o.city AS origin_city, o.country AS origin_country, d.city AS dest_city, d.country AS dest_country,
         f.year, SUM(f.flights) AS flights
  FROM flight_facts f
  JOIN airports o ON f.origin_id = o.airport_id
  JOIN airports d ON f.dest_id = d.airport_id
  GROUP BY ALL
), p AS (
  SELECT a.*, b.flights AS prev_flights
  FROM y a LEFT JOIN y b
    ON a.origin_city IS NOT DISTINCT FROM b.origin_city AND a.origin_country IS NOT DISTINCT FROM b.origin_country
   AND a.dest_city IS NOT DISTINCT FROM b.dest_city AND a.dest_country IS NOT DISTINCT FROM b.dest_country
   AND b.year = a.year - 1
)
SELECT origin_city, origin_country, dest_city, dest_country, year, CAST(flights AS BIGINT) AS flights,
       CAST(prev_flights AS BIGINT) AS prev_flights,
       CASE WHEN prev_flights <> 0 THEN
         sign(flights - prev_flights) * CAST((2 * abs(flights - prev_flights) * 10000 + prev_flights) // (2 * prev_flights) AS DOUBLE) / 100
       END AS change_pct
FROM p
