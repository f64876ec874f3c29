, dup AS (
  SELECT series_id, count(*) AS n FROM (SELECT series_id, date FROM event_features GROUP BY series_id, date HAVING count(*) > 1) GROUP BY series_id
), rules AS (
  SELECT series_id, 'date_unique' AS rule, 'date' AS column_name, n AS n_failed FROM dup
  UNION ALL SELECT series_id, 'not_null', 'date', count(*) FILTER (WHERE date IS NULL) FROM event_features GROUP BY series_id
  UNION ALL SELECT series_id, 'not_null', 'repo_rate', count(*) FILTER (WHERE repo_rate IS NULL) FROM event_features GROUP BY series_id
  UNION ALL SELECT series_id, 'not_null', 'raw_decision', count(*) FILTER (WHERE raw_decision IS NULL) FROM event_features GROUP BY series_id
  UNION ALL SELECT series_id, 'not_null', 'bps_change', count(*) FILTER (WHERE bps_change IS NULL) FROM event_features GROUP BY series_id
  UNION ALL SELECT series_id, 'not_null', 'is_hike', count(*) FILTER (WHERE is_hike IS NULL) FROM event_features GROUP BY series_id
  UNION ALL SELECT series_id, 'not_null', 'decision', count(*) FILTER (WHERE decision IS NULL) FROM event_features GROUP BY series_id
  UNION ALL SELECT series_id, 'in_range', 'repo_rate', count(*) FILTER (WHERE repo_rate < 2 OR repo_rate > 12) FROM event_features GROUP BY series_id
  UNION ALL SELECT series_id, 'in_range', 'bps_change', count(*) FILTER (WHERE bps_change < -200 OR bps_change > 200) FROM event_features GROUP BY series_id
  UNION ALL SELECT series_id, 'in_set', 'is_hike', count(*) FILTER (WHERE is_hike NOT IN (0, 1)) FROM event_features GROUP BY series_id
  UNION ALL SELECT series_id, 'in_set', 'decision', count(*) FILTER (WHERE decision NOT IN ('hike', 'cut', 'hold')) FROM event_features GROUP BY series_id
)
SELECT series_id, rule, column_name, n_failed FROM rules WHERE n_failed > 0
