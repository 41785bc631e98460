-- Every service (flight number, route and UTC time of day) with its period and weekdays.
WITH clean AS (
  SELECT *, scheduled_departure AT TIME ZONE 'UTC' AS departure
  FROM (SELECT DISTINCT * FROM flight_legs)
  WHERE origin_id IS NOT NULL AND dest_id IS NOT NULL AND upper(trim(status)) IN ('FLOWN', 'CANCELLED')
)
SELECT carrier_id, flight_number, origin_id, dest_id, strftime(departure, '%H:%M') AS departs,
       MIN(CAST(departure AS DATE)) AS first_date, MAX(CAST(departure AS DATE)) AS last_date,
       COUNT(DISTINCT CAST(departure AS DATE)) AS days,
       list_sort(list(DISTINCT isodow(departure))) AS weekdays,
       COUNT(*) AS legs,
       COUNT(*) FILTER (WHERE upper(trim(status)) = 'CANCELLED') AS cancelled
FROM clean
GROUP BY carrier_id, flight_number, origin_id, dest_id, strftime(departure, '%H:%M')
