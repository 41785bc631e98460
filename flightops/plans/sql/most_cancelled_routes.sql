-- The ten routes with the most cancelled flights.
SELECT o.city AS origin_city, o.country AS origin_country, d.city AS dest_city, d.country AS dest_country,
       CAST(SUM(f.cancelled) AS BIGINT) AS cancelled
FROM flight_facts f
JOIN airports o ON f.origin_id = o.airport_id
JOIN airports d ON f.dest_id = d.airport_id
GROUP BY ALL
ORDER BY cancelled DESC NULLS LAST, origin_city NULLS LAST, origin_country NULLS LAST, dest_city NULLS LAST, dest_country NULLS LAST
LIMIT 10
