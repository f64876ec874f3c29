SELECT series_id, count(*) AS n_rows, count(*) FILTER (WHERE is_hike = 1) AS n_hikes,
  CAST(count(*) FILTER (WHERE is_hike = 1) AS DOUBLE) / count(*) AS hike_rate,
  1 - CAST(count(*) FILTER (WHERE is_hike = 1) AS DOUBLE) / count(*) AS majority_accuracy
FROM complete_rows GROUP BY series_id
