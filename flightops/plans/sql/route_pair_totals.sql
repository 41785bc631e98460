-- Traffic per unordered city pair, both directions pooled; the smaller end first.
WITH r AS (
  SELECT o.city AS oc, o.country AS ok, d.city AS dc, d.country AS dk,
         SUM(f.flights) AS flights, SUM(f.delayed) AS delayed, SUM(f.cancelled) AS cancelled, SUM(f.delay_minutes) AS delay_minutes
  FROM flight_facts f
  JOIN airports o ON f.origin_id = o.airport_id
  JOIN airports d ON f.dest_id = d.airport_id
  GROUP BY ALL
), e AS (
  SELECT *, (oc IS NULL AND dc IS NOT NULL) OR (oc IS NOT NULL AND dc IS NOT NULL AND oc < dc)
            OR (oc IS NOT DISTINCT FROM dc AND (ok IS NULL OR (dk IS NOT NULL AND ok <= dk))) AS origin_first
  FROM r
)
SELECT CASE WHEN origin_first THEN oc ELSE dc END AS city_a, CASE WHEN origin_first THEN ok ELSE dk END AS country_a,
       CASE WHEN origin_first THEN dc ELSE oc END AS city_b, CASE WHEN origin_first THEN dk ELSE ok END AS country_b,
       CAST(SUM(flights) AS BIGINT) AS flights, CAST(SUM(delayed) AS BIGINT) AS delayed,
       CAST(SUM(cancelled) AS BIGINT) AS cancelled, CAST(SUM(delay_minutes) AS BIGINT) AS delay_minutes
FROM e GROUP BY 1, 2, 3, 4
