-- The five headline sums over the stored days.
SELECT
    coalesce(sum(total_rows), 0)::BIGINT AS total_rows,
    coalesce(sum(with_email), 0)::BIGINT AS with_email,
    coalesce(sum(valid_emails), 0)::BIGINT AS valid_emails,
    coalesce(sum(sendable_emails), 0)::BIGINT AS sendable_emails,
    coalesce(sum(unique_valid_emails), 0)::BIGINT AS unique_valid_emails
FROM stored_daily
