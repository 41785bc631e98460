-- Flights, delayed and cancelled per directed city route, year and month.
SELECT o.city AS origin_city, o.country AS origin_country, d.city AS dest_city, d.country AS dest_country,
       f.year, f.month, CAST(SUM(f.flights) AS BIGINT) AS flights, CAST(SUM(f.delayed) AS BIGINT) AS delayed,
       CAST(SUM(f.cancelled) AS BIGINT) AS cancelled
FROM flight_facts f
JOIN airports o ON f.origin_id = o.airport_id
JOIN airports d ON f.dest_id = d.airport_id
GROUP BY ALL
