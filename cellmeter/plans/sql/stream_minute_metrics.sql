WITH {{decoded}},
counted AS (SELECT * FROM decoded),
{{minute_totals}}
SELECT * FROM closed_minutes
