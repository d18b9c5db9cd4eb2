SELECT
    referral_no,
    referred_on,
    parsed_day,
    CASE
        WHEN parsed_day IS NOT NULL THEN 'ok'
        WHEN referred_on IS NULL OR trim(referred_on, ' ') = '' THEN 'missing'
        ELSE 'unreadable'
    END AS outcome
FROM ${referral_rows}
