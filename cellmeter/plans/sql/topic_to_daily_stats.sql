WITH {{decoded}},
counted AS (SELECT * FROM decoded),
{{minute_totals}},
minute_rows AS (SELECT * FROM closed_minutes),
{{daily_rows}}
SELECT * FROM daily_rows
