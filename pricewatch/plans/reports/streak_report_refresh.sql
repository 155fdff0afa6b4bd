-- What merging the exports removes from the streak report and adds to it.
WITH stored AS {{violation_streak_report}}, refreshed AS (
    WITH history AS {{export_history_upsert}}
    SELECT * FROM {{streaks_of_history}}
)
SELECT 'added' AS change_kind, * FROM (FROM refreshed EXCEPT ALL FROM stored)
UNION ALL
SELECT 'removed', * FROM (FROM stored EXCEPT ALL FROM refreshed)
