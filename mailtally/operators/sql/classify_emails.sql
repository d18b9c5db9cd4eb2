SELECT row_id, cleaned, has_email, address IS NOT NULL AS is_valid, address, domain
FROM ${contact_rows}
