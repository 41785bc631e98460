-- Earliest arrival still possible for every cancelled flight, directly or with one change.
WITH clean AS (
  SELECT leg_id, origin_id, dest_id, scheduled_departure AS leaves, scheduled_arrival AS arrives,
         upper(trim(status)) = 'CANCELLED' AS off
  FROM (SELECT DISTINCT * FROM flight_legs)
  WHERE origin_id IS NOT NULL AND dest_id IS NOT NULL AND upper(trim(status)) IN ('FLOWN', 'CANCELLED')
), flown AS (SELECT DISTINCT origin_id, dest_id, leaves, arrives FROM clean WHERE NOT off),
missed AS (SELECT DISTINCT origin_id, dest_id, leaves, arrives FROM clean WHERE off),
ways AS (
  SELECT c.*, f.arrives AS new_arrival, 0 AS changes
  FROM missed c
  JOIN flown f ON f.origin_id = c.origin_id AND f.dest_id = c.dest_id AND f.leaves >= c.leaves
  WHERE f.arrives <= c.arrives + INTERVAL 72 HOUR
  UNION ALL
  SELECT c.*, g.arrives, 1
  FROM missed c
  JOIN flown f ON f.origin_id = c.origin_id AND f.leaves >= c.leaves
  JOIN flown g ON g.origin_id = f.dest_id AND g.dest_id = c.dest_id AND g.leaves >= f.arrives + INTERVAL 30 MINUTE
  WHERE g.arrives <= c.arrives + INTERVAL 72 HOUR
), best AS (
  SELECT origin_id, dest_id, leaves, arrives, min(ways.new_arrival) AS new_arrival,
         arg_min(changes, {a: ways.new_arrival, c: changes}) AS changes
  FROM ways GROUP BY origin_id, dest_id, leaves, arrives
)
SELECT c.leg_id, b.new_arrival, b.changes,
       CAST(floor((epoch_us(b.new_arrival) - epoch_us(c.arrives)) / 60000000) AS BIGINT) AS added_minutes
FROM clean c LEFT JOIN best b USING (origin_id, dest_id, leaves, arrives)
WHERE c.off
