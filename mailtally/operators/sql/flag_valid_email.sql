SELECT row_id, address IS NOT NULL AS is_valid FROM ${contact_rows}
