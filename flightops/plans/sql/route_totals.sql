-- Per directed city route: summed delay minutes, cancelled, delayed and flights.
SELECT o.city AS origin_city, o.country AS origin_country, d.city AS dest_city, d.country AS dest_country,
       CAST(SUM(f.delay_minutes) AS BIGINT) AS delay_minutes,
       CAST(SUM(f.cancelled) AS BIGINT) AS cancelled,
       CAST(SUM(f.delayed) AS BIGINT) AS delayed,
       CAST(SUM(f.flights) AS BIGINT) AS flights
FROM flight_facts f
JOIN airports o ON f.origin_id = o.airport_id
JOIN airports d ON f.dest_id = d.airport_id
GROUP BY ALL
