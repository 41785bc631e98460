-- Network-wide sums and cancellation rate per year and month.
SELECT year, month, CAST(SUM(flights) AS BIGINT) AS flights, CAST(SUM(delayed) AS BIGINT) AS delayed,
       CAST(SUM(cancelled) AS BIGINT) AS cancelled, CAST(SUM(delay_minutes) AS BIGINT) AS delay_minutes,
       SUM(scheduled_distance) AS scheduled_distance, SUM(flown_distance) AS flown_distance,
       CASE WHEN SUM(flights) <> 0 THEN CAST((2 * CAST(SUM(cancelled) AS HUGEINT) * 10000 + SUM(flights)) // (2 * SUM(flights)) AS DOUBLE) / 100 END AS cancel_pct
FROM flight_facts GROUP BY year, month
