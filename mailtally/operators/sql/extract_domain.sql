SELECT
    row_id,
    CASE WHEN address IS NOT NULL THEN split_part(cleaned, '@', 2) END AS typed_domain,
    domain
FROM ${contact_rows}
