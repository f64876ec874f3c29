SELECT DISTINCT series_id,
  CAST(CASE WHEN month(date) >= 4 THEN year(date) ELSE year(date) - 1 END AS VARCHAR) || '-' ||
  CAST(CASE WHEN month(date) >= 4 THEN year(date) + 1 ELSE year(date) END AS VARCHAR) AS fiscal_year
FROM decision_events
