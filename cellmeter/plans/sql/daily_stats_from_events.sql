WITH counted AS (SELECT * FROM subscriber_events),
{{minute_totals}},
minute_rows AS (SELECT * FROM minute_totals),
{{daily_rows}}
SELECT * FROM daily_rows
