, dup AS (
  SELECT series_id, count(*) FILTER (WHERE greatest(n_general, n_food, n_fuel) > 1) AS n FROM comp_months GROUP BY series_id
), clean AS (
  SELECT * FROM index_monthly WHERE series_id NOT IN (SELECT series_id FROM dup WHERE n > 0)
), rules AS (
  SELECT series_id, 'date_unique' AS rule, 'date' AS column_name, n AS n_failed FROM dup
  UNION ALL SELECT series_id, 'not_null', 'date', count(*) FILTER (WHERE date IS NULL) FROM clean GROUP BY series_id
  UNION ALL SELECT series_id, 'not_null', 'cpi_general', count(*) FILTER (WHERE cpi_general IS NULL) FROM clean GROUP BY series_id
  UNION ALL SELECT series_id, 'not_null', 'cpi_food', count(*) FILTER (WHERE cpi_food IS NULL) FROM clean GROUP BY series_id
  UNION ALL SELECT series_id, 'not_null', 'cpi_fuel', count(*) FILTER (WHERE cpi_fuel IS NULL) FROM clean GROUP BY series_id
  UNION ALL SELECT series_id, 'not_null', 'cpi_core', count(*) FILTER (WHERE cpi_core IS NULL) FROM clean GROUP BY series_id
  UNION ALL SELECT series_id, 'positive', 'cpi_general', count(*) FILTER (WHERE cpi_general <= 0) FROM clean GROUP BY series_id
  UNION ALL SELECT series_id, 'positive', 'cpi_food', count(*) FILTER (WHERE cpi_food <= 0) FROM clean GROUP BY series_id
  UNION ALL SELECT series_id, 'positive', 'cpi_fuel', count(*) FILTER (WHERE cpi_fuel <= 0) FROM clean GROUP BY series_id
  UNION ALL SELECT series_id, 'in_range', 'cpi_general_yoy', count(*) FILTER (WHERE cpi_general_yoy < -20 OR cpi_general_yoy > 30) FROM clean GROUP BY series_id
  UNION ALL SELECT series_id, 'in_range', 'cpi_food_yoy', count(*) FILTER (WHERE cpi_food_yoy < -20 OR cpi_food_yoy > 30) FROM clean GROUP BY series_id
  UNION ALL SELECT series_id, 'in_range', 'cpi_fuel_yoy', count(*) FILTER (WHERE cpi_fuel_yoy < -20 OR cpi_fuel_yoy > 30) FROM clean GROUP BY series_id
  UNION ALL SELECT series_id, 'in_range', 'cpi_core_yoy', count(*) FILTER (WHERE cpi_core_yoy < -20 OR cpi_core_yoy > 30) FROM clean GROUP BY series_id
)
SELECT series_id, rule, column_name, n_failed FROM rules WHERE n_failed > 0
