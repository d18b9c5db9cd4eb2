SELECT row_id, cleaned FROM ${contact_rows}
