SELECT row_id, address FROM ${contact_rows}
