WITH missing AS (FROM ${daily_total_rows} ANTI JOIN stored_daily USING (metric_date))
SELECT
    min(metric_date) AS start_date,
    max(metric_date) AS end_date,
    count(*) AS day_count,
    sum(total_rows)::BIGINT AS total_rows
FROM (SELECT *, metric_date - row_number() OVER (ORDER BY metric_date)::INT AS run FROM missing)
GROUP BY run
