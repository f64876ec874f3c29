, counts AS (
  SELECT series_id, count(*) FILTER (WHERE is_hike = 1) AS total_hikes,
         count(*) FILTER (WHERE is_hike = 1 AND cpi_food_yoy > cpi_core_yoy) AS supply_dominant_hikes
  FROM event_features GROUP BY series_id
)
SELECT series_id, total_hikes, supply_dominant_hikes,
  coalesce(round_even(CAST(supply_dominant_hikes AS DOUBLE) * CAST(100 AS DOUBLE) / nullif(total_hikes, 0), 1), CAST(0 AS DOUBLE)) AS pct_supply_dominant
FROM counts
