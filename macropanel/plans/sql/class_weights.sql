, numbered AS (
  SELECT series_id, is_hike, row_number() OVER (PARTITION BY series_id ORDER BY date, path, row_no) - 1 AS i,
         count(*) OVER (PARTITION BY series_id) AS n
  FROM complete_rows
), train AS (
  SELECT series_id, fold, is_hike FROM numbered, (SELECT CAST(range AS INTEGER) AS fold FROM range(1, 6)) f
  WHERE n // 6 > 0 AND i < n - (6 - fold) * (n // 6)
), counts AS (
  SELECT series_id, fold, is_hike, count(*) AS n_class FROM train GROUP BY ALL
)
SELECT series_id, fold, is_hike, n_class,
  CAST(sum(n_class) OVER (PARTITION BY series_id, fold) AS DOUBLE) / (2 * n_class) AS weight
FROM counts
