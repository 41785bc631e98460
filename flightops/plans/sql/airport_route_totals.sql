-- Cancelled and delayed flights and minutes per delayed flight per origin airport and route.
SELECT o.airport_id, o.airport_name, o.city AS origin_city, o.country AS origin_country,
       d.city AS dest_city, d.country AS dest_country,
       CAST(SUM(f.cancelled) AS BIGINT) AS cancelled, CAST(SUM(f.delayed) AS BIGINT) AS delayed,
       CASE WHEN SUM(f.delayed) <> 0 THEN CAST(SUM(f.delay_minutes) AS DOUBLE) / CAST(SUM(f.delayed) AS DOUBLE) END AS minutes_per_delayed
FROM flight_facts f
JOIN airports o ON f.origin_id = o.airport_id
JOIN airports d ON f.dest_id = d.airport_id
GROUP BY ALL
