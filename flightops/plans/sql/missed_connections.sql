-- Same-carrier connections of 30 to 240 minutes per airport, and those that broke.
WITH clean AS (
  SELECT *, upper(trim(status)) = 'CANCELLED' AS off
  FROM (SELECT DISTINCT * FROM flight_legs)
  WHERE origin_id IS NOT NULL AND dest_id IS NOT NULL AND upper(trim(status)) IN ('FLOWN', 'CANCELLED')
), pairs AS (
  SELECT a.dest_id AS airport_id, a.off OR b.off AS broken, b.actual_departure - a.actual_arrival AS gap
  FROM clean a
  JOIN clean b ON a.carrier_id = b.carrier_id AND a.dest_id = b.origin_id AND b.dest_id <> a.origin_id
   AND b.scheduled_departure BETWEEN a.scheduled_arrival + INTERVAL 30 MINUTE AND a.scheduled_arrival + INTERVAL 240 MINUTE
), c AS (
  SELECT airport_id, COUNT(*) AS connections,
         COUNT(*) FILTER (WHERE broken) AS cancelled,
         COUNT(*) FILTER (WHERE NOT broken AND gap IS NOT NULL) AS reported,
         COUNT(*) FILTER (WHERE NOT broken AND gap < INTERVAL 30 MINUTE) AS missed
  FROM pairs GROUP BY airport_id
)
SELECT *, CASE WHEN reported <> 0 THEN CAST((2 * missed * 10000 + reported) // (2 * reported) AS DOUBLE) / 100 END AS missed_pct
FROM c
