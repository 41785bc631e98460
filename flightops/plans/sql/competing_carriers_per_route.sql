-- Carriers per city route, the largest carrier's share and the Herfindahl-Hirschman index.
WITH pc AS (
  SELECT o.city AS origin_city, o.country AS origin_country, d.city AS dest_city, d.country AS dest_country,
         f.carrier_id, SUM(f.flights) AS flights
  FROM flight_facts f
  JOIN airports o ON f.origin_id = o.airport_id
  JOIN airports d ON f.dest_id = d.airport_id
  GROUP BY ALL
), t AS (
  SELECT origin_city, origin_country, dest_city, dest_country, COUNT(*) AS carriers, SUM(flights) AS total,
         MAX(flights) AS top, SUM(CAST(flights AS DOUBLE) * CAST(flights AS DOUBLE)) AS squares
  FROM pc WHERE flights > 0 GROUP BY ALL
)
SELECT origin_city, origin_country, dest_city, dest_country, carriers,
       CAST(top AS DOUBLE) / CAST(total AS DOUBLE) AS top_share,
       squares / (CAST(total AS DOUBLE) * CAST(total AS DOUBLE)) AS hhi
FROM t WHERE total > 0
