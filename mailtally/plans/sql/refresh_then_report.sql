-- The historical report, with the stored tables replaced by their refreshed versions.
WITH daily AS ${refresh_range},
domains AS ${refresh_range_domains},
history AS ${refresh_range_history}
SELECT section, label, value::BIGINT AS value
FROM (
    WITH stored_daily AS (FROM daily),
    stored_domains AS (FROM domains),
    stored_history AS (FROM history)
    SELECT * FROM ${history_report}
)
WHERE section <> 'series'
