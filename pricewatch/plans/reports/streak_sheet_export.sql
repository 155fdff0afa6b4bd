-- The streaks in sheet order, with day-first dates.
SELECT category,
       2 + row_number() OVER (
           PARTITION BY category
           ORDER BY product NULLS FIRST, client || coalesce('-' || representative, '') NULLS FIRST,
                    seller NULLS FIRST, listing_id NULLS FIRST, first_violation_date NULLS FIRST,
                    last_violation_date NULLS FIRST, violation_days) AS row_no,
       product, client, representative, seller, listing_id,
       strftime(first_violation_date, '%d/%m/%Y') AS first_day_text,
       strftime(last_violation_date, '%d/%m/%Y') AS last_day_text,
       violation_days
FROM {{violation_streak_report}}
