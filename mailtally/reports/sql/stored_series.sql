-- The nine measures of each stored day, in long form.
SELECT metric_date, variable, value::DOUBLE AS value
FROM stored_daily UNPIVOT INCLUDE NULLS (
    value FOR variable IN (
        total_rows, with_email, valid_emails, invalid_emails, duplicates_extra_rows,
        unique_valid_emails, sendable_emails, total_opens, total_clicks
    )
)
