SELECT * FROM nearest
