SELECT * EXCLUDE (updated_at) FROM ${upsert_email_history}
