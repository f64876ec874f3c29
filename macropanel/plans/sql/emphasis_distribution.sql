SELECT series_id, stated_emphasis, count(*) AS n_meetings FROM review_current GROUP BY ALL
