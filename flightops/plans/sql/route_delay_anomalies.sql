-- Route months whose delay rate is more than three standard deviations above the route's mean.
WITH m AS (
  SELECT o.city AS origin_city, o.country AS origin_country, d.city AS dest_city, d.country AS dest_country,
         f.year, f.month, SUM(f.flights) AS flights, SUM(f.delayed) AS delayed
  FROM flight_facts f
  JOIN airports o ON f.origin_id = o.airport_id
  JOIN airports d ON f.dest_id = d.airport_id
  GROUP BY ALL
), r AS (
  SELECT *, CAST(delayed AS DOUBLE) / CAST(flights AS DOUBLE) AS delay_rate FROM m WHERE flights > 0 AND delayed IS NOT NULL
), s AS (
  SELECT *, COUNT(*) OVER w AS n, AVG(delay_rate) OVER w AS mean_rate, STDDEV_POP(delay_rate) OVER w AS sd_rate
  FROM r WINDOW w AS (PARTITION BY origin_city, origin_country, dest_city, dest_country)
)
SELECT origin_city, origin_country, dest_city, dest_country, year, month, delay_rate, mean_rate, sd_rate
FROM s WHERE n >= 6 AND delay_rate > mean_rate + 3 * sd_rate
