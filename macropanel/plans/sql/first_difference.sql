SELECT * FROM first_difference
