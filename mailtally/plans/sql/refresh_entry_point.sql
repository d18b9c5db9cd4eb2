WITH forms(run_form, low, high) AS (
    VALUES
        ('both', DATE '2025-09-01', DATE '2025-09-30'),
        ('start', DATE '2025-09-01', DATE 'infinity'),
        ('end', DATE '-infinity', DATE '2025-09-30'),
        ('none', DATE '-infinity', DATE 'infinity'),
        ('full', DATE '-infinity', DATE 'infinity')
)
SELECT
    run_form,
    count(DISTINCT metric_date) AS day_count,
    min(metric_date) AS first_day,
    max(metric_date) AS last_day,
    count(metric_date) AS total_rows,
    count(DISTINCT (metric_date, domain)) FILTER (address IS NOT NULL) AS domain_rows,
    count(DISTINCT address) AS addresses,
    (SELECT count(created_at) FROM contacts) AS detail_rows
FROM forms LEFT JOIN ${dated_contact_rows} ON metric_date BETWEEN low AND high
GROUP BY run_form
