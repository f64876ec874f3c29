SELECT page_id, series_id, url, clean_text FROM clean_pages
