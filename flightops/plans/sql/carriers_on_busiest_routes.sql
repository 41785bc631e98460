-- Distinct names of carriers flying one of the ten busiest routes.
WITH r AS (
  SELECT o.city AS origin_city, o.country AS origin_country, d.city AS dest_city, d.country AS dest_country,
         f.carrier_id, f.flights
  FROM flight_facts f
  JOIN airports o ON f.origin_id = o.airport_id
  JOIN airports d ON f.dest_id = d.airport_id
), top AS (
  SELECT origin_city, origin_country, dest_city, dest_country, SUM(flights) AS flights
  FROM r GROUP BY ALL
  ORDER BY flights DESC NULLS LAST, origin_city NULLS LAST, origin_country NULLS LAST, dest_city NULLS LAST, dest_country NULLS LAST
  LIMIT 10
)
SELECT DISTINCT c.carrier_name
FROM r JOIN carriers c ON r.carrier_id = c.carrier_id
WHERE EXISTS (SELECT 1 FROM top t WHERE (r.origin_city = t.origin_city AND r.origin_country = t.origin_country AND r.dest_city = t.dest_city AND r.dest_country = t.dest_country))
