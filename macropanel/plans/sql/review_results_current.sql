SELECT * FROM review_current
