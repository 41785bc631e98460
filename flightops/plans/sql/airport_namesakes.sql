-- Airport names held by two or more airport ids.
SELECT airport_name, COUNT(airport_id) AS airports, COUNT(DISTINCT city) AS cities
FROM airports GROUP BY airport_name HAVING COUNT(airport_id) > 1
