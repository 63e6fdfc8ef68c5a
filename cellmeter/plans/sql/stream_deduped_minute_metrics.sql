WITH {{decoded}},
counted AS (SELECT DISTINCT {{event_fields}} FROM decoded),
{{minute_totals}}
SELECT * FROM closed_minutes
