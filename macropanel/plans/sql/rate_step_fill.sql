, matched AS (
  SELECT m.series_id, m.date, r.repo_rate AS matched_rate
  FROM index_monthly m LEFT JOIN rate_on_day r ON r.series_id = m.series_id AND r.date = m.date
)
SELECT series_id, date, matched_rate,
  last_value(matched_rate IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS repo_rate
FROM matched
