SELECT series_id, path, row_no, date, component, value FROM index_observations
