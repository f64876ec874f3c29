SELECT * FROM current_links
