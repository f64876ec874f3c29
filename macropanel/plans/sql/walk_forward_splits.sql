, numbered AS (
  SELECT series_id, path, row_no,
         row_number() OVER (PARTITION BY series_id ORDER BY date, path, row_no) - 1 AS i,
         count(*) OVER (PARTITION BY series_id) AS n
  FROM complete_rows
), folds AS (
  SELECT *, n // 6 AS t, f.fold FROM numbered, (SELECT CAST(range AS INTEGER) AS fold FROM range(1, 6)) f
)
SELECT series_id, path, row_no, fold,
  CASE WHEN i < n - (6 - fold) * t THEN 'train' ELSE 'test' END AS role
FROM folds WHERE t > 0 AND i < n - (5 - fold) * t
