SELECT row_id, has_email FROM ${contact_rows}
