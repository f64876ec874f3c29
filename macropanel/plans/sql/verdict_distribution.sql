SELECT series_id, agreement_verdict, count(*) AS n_meetings FROM review_current GROUP BY ALL
