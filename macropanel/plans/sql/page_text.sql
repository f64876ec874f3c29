SELECT page_id, series_id, url, text FROM page_text
