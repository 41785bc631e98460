-- Each airport's most frequent cancellation justification text.
WITH j AS (
  SELECT a.airport_id, a.airport_name, r.reason, COUNT(*) AS n
  FROM cancellations c JOIN airports a ON c.airport_id = a.airport_id JOIN reasons r ON c.reason_id = r.reason_id
  GROUP BY ALL
), k AS (
  SELECT *, SUM(n) OVER (PARTITION BY airport_id) AS total,
         ROW_NUMBER() OVER (PARTITION BY airport_id ORDER BY n DESC, reason) AS place
  FROM j
)
SELECT airport_id, airport_name, reason, n AS reason_count, CAST(total AS BIGINT) AS total FROM k WHERE place = 1
