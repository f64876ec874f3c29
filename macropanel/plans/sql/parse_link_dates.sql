SELECT * FROM dated_links
