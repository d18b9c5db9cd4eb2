-- The contacts that have a day.
SELECT * FROM ${contact_rows} WHERE metric_date IS NOT NULL
