SELECT series_id, decision, count(*) AS n_meetings FROM decision_events GROUP BY series_id, decision
