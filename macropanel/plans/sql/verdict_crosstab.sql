, decisions AS (
  SELECT series_id, date, arg_max(decision, row_no) AS decision FROM decision_events GROUP BY series_id, date
)
SELECT d.decision,
  count(*) FILTER (WHERE r.agreement_verdict = 'aligned') AS aligned,
  count(*) FILTER (WHERE r.agreement_verdict = 'partially_aligned') AS partially_aligned,
  count(*) FILTER (WHERE r.agreement_verdict = 'diverging') AS diverging
FROM review_current r JOIN decisions d ON d.series_id = r.series_id AND d.date = r.meeting_date
GROUP BY d.decision
