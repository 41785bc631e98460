-- Justification ranking restricted to the ten airports with the highest cancellation rate.
WITH s AS (
  SELECT a.airport_id, SUM(f.cancelled) AS cancelled, SUM(f.flights) AS flights
  FROM flight_facts f JOIN airports a ON f.origin_id = a.airport_id
  GROUP BY a.airport_id
), worst AS (
  SELECT airport_id FROM s
  ORDER BY CASE WHEN flights <> 0 THEN (2 * cancelled * 10000 + flights) // (2 * flights) END DESC NULLS LAST, airport_id
  LIMIT 10
)
SELECT r.reason, COUNT(*) AS cancellations
FROM cancellations c JOIN reasons r ON c.reason_id = r.reason_id
WHERE c.airport_id IN (SELECT airport_id FROM worst)
GROUP BY r.reason
ORDER BY cancellations DESC, r.reason
LIMIT 10
