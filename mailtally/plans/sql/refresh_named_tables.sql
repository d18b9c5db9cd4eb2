WITH refreshed AS (
    SELECT month(metric_date) - 8 AS since, * FROM ${contact_rows}
    WHERE metric_date BETWEEN '2025-09-01' AND '2025-10-31'
),
versions (since, table_name, key, measure) AS (
    SELECT 0, 'metrics_daily', [metric_date::VARCHAR], total_rows FROM stored_daily
    UNION ALL
    SELECT since, 'metrics_daily', [metric_date::VARCHAR], count(*) FROM refreshed GROUP BY ALL
    UNION ALL
    SELECT 0, 'metrics_top_domains_daily', [metric_date::VARCHAR, domain], cnt FROM stored_domains
    UNION ALL
    SELECT since, 'metrics_top_domains_daily', [metric_date::VARCHAR, domain], count(*)
    FROM refreshed WHERE address IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 0, 'metrics_repeated_emails', [email], occurrences FROM stored_history
    UNION ALL
    SELECT since, 'metrics_repeated_emails', [address], count(*)
    FROM refreshed WHERE address IS NOT NULL GROUP BY ALL
),
stages (stage) AS (VALUES (1), (2), (3)),
names (table_name) AS (
    VALUES ('metrics_daily'), ('metrics_top_domains_daily'), ('metrics_repeated_emails'), ('data_full')
),
visible AS (
    SELECT stage, table_name, arg_max(measure, since) AS measure
    FROM versions JOIN stages ON since <= stage
    GROUP BY stage, table_name, key
    UNION ALL
    SELECT stage, 'data_full', 1 FROM contacts, stages
    WHERE created_at IS NOT NULL AND (stage < 3 OR date_trunc('month', created_at) != '2024-12-01')
    UNION ALL
    SELECT 3, 'data_full', 1 FROM detail_archive WHERE date_trunc('month', created_at) = '2024-12-01'
)
SELECT stage, table_name, count(measure) AS row_count, coalesce(sum(measure), 0)::BIGINT AS measure_sum
FROM stages CROSS JOIN names LEFT JOIN visible USING (stage, table_name)
GROUP BY stage, table_name
