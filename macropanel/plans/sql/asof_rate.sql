SELECT * FROM asof_rate
