-- Fact rows breaking each consistency rule.
WITH f AS (
  SELECT f.*, o.airport_id IS NOT NULL AS origin_known, d.airport_id IS NOT NULL AS dest_known
  FROM flight_facts f
  LEFT JOIN airports o ON f.origin_id = o.airport_id
  LEFT JOIN airports d ON f.dest_id = d.airport_id
), c AS (
  SELECT COUNT(*) FILTER (WHERE NOT origin_known) AS unknown_origin,
         COUNT(*) FILTER (WHERE NOT dest_known) AS unknown_dest,
         COUNT(*) FILTER (WHERE flights = 0) AS zero_flights,
         COUNT(*) FILTER (WHERE cancelled > flights) AS cancelled_over_flights,
         COUNT(*) FILTER (WHERE delayed + cancelled > flights) AS delayed_over_flown,
         COUNT(*) FILTER (WHERE flown_distance > scheduled_distance) AS flown_over_scheduled,
         COUNT(*) FILTER (WHERE flights IS NULL OR delayed IS NULL OR cancelled IS NULL OR delay_minutes IS NULL
                          OR scheduled_distance IS NULL OR flown_distance IS NULL) AS null_measure
  FROM f
), r AS (
  SELECT COALESCE(SUM(n - 1), 0) AS repeated_row FROM (
    SELECT COUNT(*) AS n FROM flight_facts
    GROUP BY year, month, origin_id, dest_id, carrier_id, flights, delayed, cancelled, delay_minutes, scheduled_distance, flown_distance
  )
)
SELECT rule, CAST("rows" AS BIGINT) AS "rows" FROM (
  SELECT 'unknown_origin' AS rule, unknown_origin AS "rows" FROM c UNION ALL
  SELECT 'unknown_dest', unknown_dest FROM c UNION ALL
  SELECT 'zero_flights', zero_flights FROM c UNION ALL
  SELECT 'cancelled_over_flights', cancelled_over_flights FROM c UNION ALL
  SELECT 'delayed_over_flown', delayed_over_flown FROM c UNION ALL
  SELECT 'flown_over_scheduled', flown_over_scheduled FROM c UNION ALL
  SELECT 'null_measure', null_measure FROM c UNION ALL
  SELECT 'repeated_row', repeated_row FROM r
)
