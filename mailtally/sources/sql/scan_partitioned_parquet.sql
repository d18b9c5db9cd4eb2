SELECT email, agency, destination, activation, locator, created_at
FROM detail_archive
WHERE created_at BETWEEN '2023-12-15' AND '2024-09-30'
