, idx AS (
  SELECT series_id, max(date) AS index_date FROM index_monthly GROUP BY series_id
), idx_row AS (
  SELECT i.series_id, i.index_date, m.cpi_general_yoy, m.cpi_food_yoy, m.cpi_fuel_yoy, m.cpi_core_yoy
  FROM idx i JOIN index_monthly m ON m.series_id = i.series_id AND m.date = i.index_date
), rate AS (
  SELECT series_id, max(date) AS rate_date, arg_max(repo_rate, date_diff('day', DATE '1900-01-01', date) * CAST(100000000 AS BIGINT) + row_no) AS repo_rate
  FROM decision_events GROUP BY series_id
)
SELECT coalesce(i.series_id, r.series_id) AS series_id, i.index_date, i.cpi_general_yoy, i.cpi_food_yoy, i.cpi_fuel_yoy, i.cpi_core_yoy,
       r.rate_date, r.repo_rate
FROM idx_row i FULL OUTER JOIN rate r ON r.series_id = i.series_id
