SELECT opens, count(*) AS row_count, opens_value AS value FROM ${contact_rows} GROUP BY ALL
