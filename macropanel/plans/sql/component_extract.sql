-- Monthly values of the rows labelled exactly 'A.3) Shelter', after each sheet's title rows.
SELECT series_id, path, row_no,
       CAST(try_strptime('01-' || mt, '%d-%b-%Y') AS DATE) AS date,
       CASE WHEN regexp_full_match(vt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(vt AS DOUBLE) END AS cpi_shelter
FROM idx_fields
WHERE regexp_full_match(mt, '[A-Za-z]{3}-[0-9]{4}')
  AND try_strptime('01-' || mt, '%d-%b-%Y') IS NOT NULL
  AND lbl = 'A.3) Shelter'
