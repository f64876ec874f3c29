SELECT d.series_id, d.fiscal_year, d.pos, d.text, d.link_date,
  CASE WHEN d.link_date IS NULL THEN 'no_date' ELSE 'no_meeting_in_range' END AS reason
FROM dated_links d ANTI JOIN nearest n ON n.series_id = d.series_id AND n.fiscal_year = d.fiscal_year AND n.pos = d.pos
