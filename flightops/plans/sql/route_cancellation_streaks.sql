-- Longest run of consecutive fully cancelled days per directed city route.
WITH clean AS (
  SELECT leg_id, carrier_id, origin_id, dest_id, scheduled_departure, actual_departure,
         upper(trim(status)) AS status, reason_id, distance_km, recorded_at,
         CAST(year(scheduled_departure AT TIME ZONE 'UTC') AS INTEGER) AS year,
         CAST(month(scheduled_departure AT TIME ZONE 'UTC') AS INTEGER) AS month,
         CAST(floor((epoch_us(actual_departure) - epoch_us(scheduled_departure)) / 60000000.0) AS BIGINT) AS delay_minutes
  FROM (SELECT DISTINCT * FROM flight_legs)
  WHERE origin_id IS NOT NULL AND dest_id IS NOT NULL AND upper(trim(status)) IN ('FLOWN', 'CANCELLED')
), d AS (
  SELECT o.city AS origin_city, o.country AS origin_country, x.city AS dest_city, x.country AS dest_country,
         CAST(c.scheduled_departure AT TIME ZONE 'UTC' AS DATE) AS flight_date,
         COUNT(*) AS scheduled, COUNT(*) FILTER (WHERE c.status = 'CANCELLED') AS cancelled
  FROM clean c
  JOIN airports o ON c.origin_id = o.airport_id
  JOIN airports x ON c.dest_id = x.airport_id
  GROUP BY ALL
), closed AS (
  SELECT *, flight_date - CAST(ROW_NUMBER() OVER (PARTITION BY origin_city, origin_country, dest_city, dest_country
                                                  ORDER BY flight_date) AS INTEGER) AS island
  FROM d WHERE scheduled = cancelled
), runs AS (
  SELECT origin_city, origin_country, dest_city, dest_country, island, COUNT(*) AS days, MIN(flight_date) AS start
  FROM closed GROUP BY ALL
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY origin_city, origin_country, dest_city, dest_country ORDER BY days DESC, start) AS place,
         SUM(days) OVER (PARTITION BY origin_city, origin_country, dest_city, dest_country) AS total
  FROM runs
)
SELECT origin_city, origin_country, dest_city, dest_country, days AS longest_streak, start AS streak_start,
       CAST(total AS BIGINT) AS cancelled_days
FROM ranked WHERE place = 1
