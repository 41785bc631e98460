-- Distinct feed records, late records and the largest lag in hours per month flown.
SELECT CAST(year(scheduled_departure AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(scheduled_departure AT TIME ZONE 'UTC') AS INTEGER) AS month,
       COUNT(*) AS records,
       COUNT(*) FILTER (WHERE epoch_us(recorded_at) - epoch_us(scheduled_departure) > 7 * 86400000000) AS late_records,
       CAST(MAX(floor((epoch_us(recorded_at) - epoch_us(scheduled_departure)) / 3600000000.0)) AS BIGINT) AS max_lag_hours
FROM (SELECT DISTINCT * FROM flight_legs)
GROUP BY 1, 2
