SELECT series_id, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date FROM index_monthly GROUP BY series_id
