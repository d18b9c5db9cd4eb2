SELECT
    mail AS email,
    parsed_day AS created_at,
    referrer AS agency,
    resort AS destination,
    stage AS activation,
    booking_code AS locator,
    NULL::VARCHAR AS opens,
    NULL::VARCHAR AS clicks
FROM ${referral_rows}
