SELECT series_id, CAST(year(date) AS INTEGER) AS year,
  round_even(avg(cpi_general_yoy), 2) AS cpi_general_yoy, round_even(avg(cpi_food_yoy), 2) AS cpi_food_yoy,
  round_even(avg(cpi_fuel_yoy), 2) AS cpi_fuel_yoy, round_even(avg(cpi_core_yoy), 2) AS cpi_core_yoy
FROM index_monthly GROUP BY series_id, year(date)
