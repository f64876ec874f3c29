SELECT catalog_id, series_id, fiscal_year, pos, text, href FROM flat_links
