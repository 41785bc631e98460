-- The ten most frequent cancellation justifications, grouped by exact text.
SELECT r.reason, COUNT(*) AS cancellations
FROM cancellations c JOIN reasons r ON c.reason_id = r.reason_id
GROUP BY r.reason
ORDER BY cancellations DESC, r.reason
LIMIT 10
