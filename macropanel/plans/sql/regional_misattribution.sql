, counts AS (
  SELECT series_id, count(*) FILTER (WHERE is_hike = 1) AS total_hikes,
         count(*) FILTER (WHERE is_hike = 1 AND cpi_food_yoy > cpi_core_yoy) AS supply_dominant_hikes
  FROM event_features GROUP BY series_id
), regions AS (
  SELECT c.region_code, count(*) AS n_series, sum(total_hikes) AS total_hikes, sum(supply_dominant_hikes) AS supply_dominant_hikes
  FROM counts JOIN series_catalog c USING (series_id) GROUP BY c.region_code
)
SELECT region_code, n_series, CAST(total_hikes AS BIGINT) AS total_hikes, CAST(supply_dominant_hikes AS BIGINT) AS supply_dominant_hikes,
  coalesce(round_even(CAST(supply_dominant_hikes AS DOUBLE) * CAST(100 AS DOUBLE) / nullif(total_hikes, 0), 1), CAST(0 AS DOUBLE)) AS pct_supply_dominant
FROM regions
