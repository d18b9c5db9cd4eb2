SELECT row_id, opens_value, clicks_value FROM ${contact_rows}
