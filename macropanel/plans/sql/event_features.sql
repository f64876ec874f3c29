SELECT * FROM event_features
