-- Flights, cancellations and cancellation rate per carrier, year and month.
SELECT carrier_id, year, month, CAST(SUM(flights) AS BIGINT) AS flights, CAST(SUM(cancelled) AS BIGINT) AS cancelled,
       CASE WHEN SUM(flights) <> 0 THEN CAST((2 * CAST(SUM(cancelled) AS HUGEINT) * 10000 + SUM(flights)) // (2 * SUM(flights)) AS DOUBLE) / 100 END AS cancel_pct
FROM flight_facts GROUP BY carrier_id, year, month
