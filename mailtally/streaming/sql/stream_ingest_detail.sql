SELECT DISTINCT
    message_id,
    email,
    agency,
    destination,
    activation,
    locator,
    created_at::DATE AS created_at,
    year(created_at)::INT AS year,
    month(created_at)::INT AS month
FROM contact_feed
WHERE created_at IS NOT NULL
