-- One row per airport: departures, arrivals, rates and recorded cancellations.
WITH dep AS (SELECT origin_id AS airport_id, SUM(flights) AS dep, SUM(delayed) AS delayed, SUM(cancelled) AS cancelled FROM flight_facts GROUP BY 1),
     arr AS (SELECT dest_id AS airport_id, SUM(flights) AS arr FROM flight_facts GROUP BY 1),
     rec AS (SELECT airport_id, COUNT(*) AS rec FROM cancellations GROUP BY 1),
     j AS (
       SELECT a.airport_id, a.airport_name, a.city, a.country, COALESCE(dep.dep, 0) AS departures,
              COALESCE(arr.arr, 0) AS arrivals, dep.delayed, dep.cancelled, COALESCE(rec.rec, 0) AS records
       FROM airports a LEFT JOIN dep USING (airport_id) LEFT JOIN arr USING (airport_id) LEFT JOIN rec USING (airport_id)
     )
SELECT airport_id, airport_name, city, country, CAST(departures AS BIGINT) AS departures, CAST(arrivals AS BIGINT) AS arrivals,
       CASE WHEN departures <> 0 THEN CAST((2 * CAST(delayed AS HUGEINT) * 10000 + departures) // (2 * departures) AS DOUBLE) / 100 END AS delay_pct, CASE WHEN departures <> 0 THEN CAST((2 * CAST(cancelled AS HUGEINT) * 10000 + departures) // (2 * departures) AS DOUBLE) / 100 END AS cancel_pct,
       CAST(records AS BIGINT) AS cancellation_records
FROM j
