-- Every streak below the suggested price.
WITH history AS {{scan_snapshots}}
SELECT * FROM {{streaks_of_history}}
