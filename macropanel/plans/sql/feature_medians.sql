SELECT series_id, median(cpi_general_yoy) AS cpi_general_yoy, median(cpi_food_yoy) AS cpi_food_yoy, median(cpi_fuel_yoy) AS cpi_fuel_yoy,
  median(cpi_core_yoy) AS cpi_core_yoy, median(core_lag1) AS core_lag1, median(core_lag2) AS core_lag2, median(core_3m_avg) AS core_3m_avg
FROM complete_rows GROUP BY series_id
