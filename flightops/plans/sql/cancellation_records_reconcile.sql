-- Recorded cancellations against the facts' cancelled counts per airport and month.
WITH r AS (SELECT airport_id, year, month, COUNT(*) AS recorded FROM cancellations WHERE airport_id IS NOT NULL GROUP BY ALL),
     p AS (SELECT origin_id AS airport_id, year, month, SUM(cancelled) AS reported FROM flight_facts WHERE origin_id IS NOT NULL GROUP BY ALL)
SELECT COALESCE(r.airport_id, p.airport_id) AS airport_id, COALESCE(r.year, p.year) AS year, COALESCE(r.month, p.month) AS month,
       CAST(COALESCE(recorded, 0) AS BIGINT) AS recorded, CAST(COALESCE(reported, 0) AS BIGINT) AS reported,
       CAST(COALESCE(recorded, 0) - COALESCE(reported, 0) AS BIGINT) AS difference
FROM r FULL OUTER JOIN p ON r.airport_id = p.airport_id AND r.year = p.year AND r.month = p.month
