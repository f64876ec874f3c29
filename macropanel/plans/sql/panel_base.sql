-- Shared tables derived from the raw sheet tables, as DuckDB common table expressions.
WITH
idx_nb AS (
  SELECT series_id, path, row_no, cells FROM index_sheet_cells
  WHERE row_no > 0
    AND len(list_filter(cells, lambda x: x IS NOT NULL AND regexp_replace(x, '^\s+|\s+$', '', 'g') <> '')) > 0
),
idx_data AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY row_no) AS k FROM idx_nb) WHERE k > 4
),
idx_fields AS (
  SELECT series_id, path, row_no,
         regexp_replace(cells[2], '^\s+|\s+$', '', 'g') AS mt,
         cells[3] AS lbl,
         regexp_replace(cells[9], '^\s+|\s+$', '', 'g') AS vt
  FROM idx_data
),
index_observations AS (
  SELECT series_id, path, row_no,
         CAST(try_strptime('01-' || mt, '%d-%b-%Y') AS DATE) AS date,
         CASE lbl WHEN 'A) General Index' THEN 'general' WHEN 'A.1) Food and beverages' THEN 'food'
                  WHEN 'A.5) Fuel and light' THEN 'fuel' END AS component,
         CASE WHEN regexp_full_match(vt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(vt AS DOUBLE) END AS value
  FROM idx_fields
  WHERE regexp_full_match(mt, '[A-Za-z]{3}-[0-9]{4}')
    AND try_strptime('01-' || mt, '%d-%b-%Y') IS NOT NULL
    AND lbl IN ('A) General Index', 'A.1) Food and beverages', 'A.5) Fuel and light')
),
comp_months AS (
  SELECT series_id, date,
         count(*) FILTER (WHERE component = 'general') AS n_general,
         count(*) FILTER (WHERE component = 'food') AS n_food,
         count(*) FILTER (WHERE component = 'fuel') AS n_fuel,
         max(value) FILTER (WHERE component = 'general') AS cpi_general,
         max(value) FILTER (WHERE component = 'food') AS cpi_food,
         max(value) FILTER (WHERE component = 'fuel') AS cpi_fuel
  FROM index_observations GROUP BY series_id, date
),
rejected AS (SELECT DISTINCT series_id FROM comp_months WHERE greatest(n_general, n_food, n_fuel) > 1),
levels AS (
  SELECT m.series_id, m.date, m.cpi_general, m.cpi_food, m.cpi_fuel,
         m.cpi_general - (m.cpi_food * coalesce(c.food_weight, CAST(0.4563 AS DOUBLE))
                          + m.cpi_fuel * coalesce(c.fuel_weight, CAST(0.0666 AS DOUBLE))) AS cpi_core
  FROM comp_months m LEFT JOIN series_catalog c ON c.series_id = m.series_id
  WHERE m.series_id NOT IN (SELECT series_id FROM rejected) AND n_general > 0 AND n_food > 0 AND n_fuel > 0
),
index_monthly AS (
  SELECT series_id, date, upper(strftime(date, '%b-%Y')) AS month_str, cpi_general, cpi_food, cpi_fuel, cpi_core,
         (cpi_general / nullif(lag(cpi_general, 12) OVER w, 0) - 1) * 100 AS cpi_general_yoy,
         (cpi_food / nullif(lag(cpi_food, 12) OVER w, 0) - 1) * 100 AS cpi_food_yoy,
         (cpi_fuel / nullif(lag(cpi_fuel, 12) OVER w, 0) - 1) * 100 AS cpi_fuel_yoy,
         (cpi_core / nullif(lag(cpi_core, 12) OVER w, 0) - 1) * 100 AS cpi_core_yoy
  FROM levels WINDOW w AS (PARTITION BY series_id ORDER BY date)
),
dec_nb AS (
  SELECT series_id, path, row_no, cells FROM decision_sheet_cells
  WHERE row_no > 0
    AND len(list_filter(cells, lambda x: x IS NOT NULL AND regexp_replace(x, '^\s+|\s+$', '', 'g') <> '')) > 0
),
dec_data AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY row_no) AS k FROM dec_nb) WHERE k > 3
),
dec_fields AS (
  SELECT series_id, path, row_no, cells,
         regexp_replace(cells[2], '^\s+|\s+$', '', 'g') AS dt,
         regexp_replace(regexp_replace(cells[3], '\s', '', 'g'), '%$', '') AS rt,
         regexp_replace(cells[4], '[\s()]', '', 'g') AS bt
  FROM dec_data
),
dec_parsed AS (
  SELECT series_id, path, row_no,
         CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(dt, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(dt, '%d/%m/%Y') AS DATE)
              WHEN regexp_full_match(dt, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}') THEN CAST(try_strptime(dt, '%b %d, %Y') AS DATE)
              WHEN regexp_full_match(dt, '[0-9]{1,7}') AND TRY_CAST(dt AS INTEGER) <= 2958465
                THEN DATE '1899-12-30' + TRY_CAST(dt AS INTEGER) END AS date,
         CASE WHEN regexp_full_match(rt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(rt AS DOUBLE) END AS repo_rate,
         cells[4] AS raw_decision,
         CASE WHEN regexp_full_match(bt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(bt AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS bps_change
  FROM dec_fields
),
decision_events AS (
  SELECT series_id, path, row_no, date, repo_rate, raw_decision, bps_change,
         CASE WHEN bps_change > 0 THEN 1 ELSE 0 END AS is_hike,
         CASE WHEN bps_change > 0 THEN 'hike' WHEN bps_change < 0 THEN 'cut' ELSE 'hold' END AS decision
  FROM dec_parsed WHERE date IS NOT NULL
),
ef_joined AS (
  SELECT e.*, m.cpi_general_yoy, m.cpi_food_yoy, m.cpi_fuel_yoy, m.cpi_core_yoy
  FROM decision_events e ASOF LEFT JOIN index_monthly m ON e.series_id = m.series_id AND e.date >= m.date
),
event_features AS (
  SELECT series_id, path, row_no, date, repo_rate, raw_decision, bps_change, is_hike, decision,
         cpi_general_yoy, cpi_food_yoy, cpi_fuel_yoy, cpi_core_yoy,
         lag(cpi_core_yoy, 1) OVER w AS core_lag1,
         lag(cpi_core_yoy, 2) OVER w AS core_lag2,
         CASE WHEN cpi_core_yoy IS NOT NULL AND lag(cpi_core_yoy, 1) OVER w IS NOT NULL AND lag(cpi_core_yoy, 2) OVER w IS NOT NULL
              THEN ((lag(cpi_core_yoy, 2) OVER w + lag(cpi_core_yoy, 1) OVER w) + cpi_core_yoy) / 3 END AS core_3m_avg
  FROM ef_joined WINDOW w AS (PARTITION BY series_id ORDER BY date, path, row_no)
),
complete_rows AS (
  SELECT * FROM event_features
  WHERE cpi_general_yoy IS NOT NULL AND cpi_food_yoy IS NOT NULL AND cpi_fuel_yoy IS NOT NULL AND cpi_core_yoy IS NOT NULL
    AND core_lag1 IS NOT NULL AND core_lag2 IS NOT NULL AND core_3m_avg IS NOT NULL
),
rate_on_day AS (
  SELECT series_id, date, arg_max(repo_rate, row_no) AS repo_rate FROM decision_events GROUP BY series_id, date
),
asof_rate AS (
  SELECT m.series_id, m.date, m.cpi_core_yoy, r.repo_rate
  FROM (SELECT series_id, date, cpi_core_yoy FROM index_monthly WHERE cpi_core_yoy IS NOT NULL) m
  ASOF JOIN rate_on_day r ON m.series_id = r.series_id AND m.date >= r.date
  WHERE r.repo_rate IS NOT NULL
),
first_difference AS (
  SELECT series_id, date,
         cpi_core_yoy - lag(cpi_core_yoy) OVER w AS core_diff,
         repo_rate - lag(repo_rate) OVER w AS repo_diff
  FROM asof_rate WINDOW w AS (PARTITION BY series_id ORDER BY date)
),
review_current AS (
  SELECT series_id, meeting_date, reviewed_at, stated_emphasis, agreement_verdict, summary, explanation FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, meeting_date
                                 ORDER BY reviewed_at DESC, stated_emphasis, agreement_verdict, summary, explanation) AS k
    FROM review_log
    WHERE error IS NULL AND stated_emphasis IS NOT NULL AND agreement_verdict IS NOT NULL AND summary IS NOT NULL AND explanation IS NOT NULL
  ) WHERE k = 1
)
,
catalog_years AS (
  SELECT catalog_id, series_id, crawled_at,
         unnest(map_entries(CAST(json_transform(catalog_json, '"MAP(VARCHAR, STRUCT(text VARCHAR, href VARCHAR)[])"')
                                 AS MAP(VARCHAR, STRUCT(text VARCHAR, href VARCHAR)[])))) AS e
  FROM link_catalogs
),
flat_links AS (
  SELECT catalog_id, series_id, e.key AS fiscal_year, CAST(i - 1 AS INTEGER) AS pos, e.value[i].text AS text, e.value[i].href AS href
  FROM catalog_years, range(1, len(e.value) + 1) r(i)
),
latest_catalog AS (
  SELECT catalog_id FROM (
    SELECT catalog_id, row_number() OVER (PARTITION BY series_id ORDER BY crawled_at DESC, catalog_id DESC) AS k FROM link_catalogs
  ) WHERE k = 1
),
current_links AS (
  SELECT series_id, fiscal_year, pos, text, href FROM flat_links WHERE catalog_id IN (SELECT catalog_id FROM latest_catalog)
),
link_phrases AS (
  SELECT *,
    regexp_extract_all(text, '(January|February|March|April|May|June|July|August|September|October|November|December)\s.*?[0-9]{4}')[-1] AS phrase
  FROM current_links
),
link_days AS (
  SELECT *, list_max(CAST(regexp_extract_all(left(phrase, length(phrase) - 4), '[0-9]{1,2}') AS INTEGER[])) AS last_day
  FROM link_phrases
),
dated_links AS (
  SELECT series_id, fiscal_year, pos, text, href,
    CAST(try_strptime(regexp_extract(phrase, '^[A-Za-z]+') || ' ' || CAST(last_day AS VARCHAR) || ' ' || right(phrase, 4), '%B %d %Y') AS DATE) AS link_date
  FROM link_days
),
meetings AS (SELECT DISTINCT series_id, date AS meeting_date FROM decision_events),
nearest AS (
  SELECT series_id, fiscal_year, pos, meeting_date, CAST(gap AS INTEGER) AS gap_days, text AS scraped_text, href AS url FROM (
    SELECT l.*, m.meeting_date, date_diff('day', l.link_date, m.meeting_date) AS gap,
           row_number() OVER (PARTITION BY l.series_id, l.fiscal_year, l.pos
                              ORDER BY abs(date_diff('day', l.link_date, m.meeting_date)), m.meeting_date) AS k
    FROM dated_links l JOIN meetings m ON m.series_id = l.series_id AND abs(date_diff('day', l.link_date, m.meeting_date)) <= 5
  ) WHERE k = 1
),
page_body AS (
  SELECT page_id, series_id, url, fetched_at,
    regexp_replace(CASE WHEN regexp_matches(html, '(?i)<body\b') THEN regexp_extract(html, '(?is)<body\b[^>]*>(.*)$', 1) ELSE html END,
                   '(?is)</body\s*>.*$', '') AS b
  FROM minutes_pages WHERE http_status = 200
),
page_text AS (
  SELECT page_id, series_id, url, fetched_at,
    replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
      regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(b,
        '(?s)<!--.*?-->', '', 'g'), '(?is)<script\b[^>]*>.*?</script\s*>', '', 'g'), '(?is)<style\b[^>]*>.*?</style\s*>', '', 'g'),
        '(?i)</(p|div|li|h[1-6]|tr)\s*>|<br\s*/?>', chr(10), 'g'), '(?s)<[^>]*>', '', 'g'),
      '&nbsp;', chr(160)), '&#160;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#34;', '"'), '&apos;', ''''),
      '&#39;', ''''), '&ndash;', chr(8211)), '&mdash;', chr(8212)), '&copy;', chr(169)), '&amp;', '&') AS text
  FROM page_body
),
clean_pages AS (
  SELECT page_id, series_id, url, fetched_at,
    array_to_string(list_filter(
      list_transform(string_split(text, chr(10)), lambda s: regexp_replace(s, '^[\s\x{00a0}\x{feff}]+|[\s\x{00a0}\x{feff}]+$', '', 'g')),
      lambda s: s <> '' AND len(list_filter(['jump to content', 'select language', 'search this site', 'site map', 'terms of use',
                                             'text size', 'high contrast view', 'print page', 'follow the office',
                                             'page last refreshed', 'central panel office'], lambda p: contains(lower(s), p))) = 0
    ), chr(10)) AS clean_text
  FROM page_text
)
