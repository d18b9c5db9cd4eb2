SELECT
    * REPLACE (created_at::DATE AS created_at),
    year(created_at)::INT AS year,
    month(created_at)::INT AS month
FROM ${project_detail}
WHERE created_at IS NOT NULL
