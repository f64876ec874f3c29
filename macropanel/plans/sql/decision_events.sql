SELECT * FROM decision_events
