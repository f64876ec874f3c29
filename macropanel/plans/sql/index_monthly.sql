SELECT * FROM index_monthly
