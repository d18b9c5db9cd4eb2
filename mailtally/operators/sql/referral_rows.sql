-- Every referral with its classified email and the day of its date text.
SELECT r.*, e.*, d.parsed_day
FROM referrals r
JOIN ${other_emails} e ON r.mail IS NOT DISTINCT FROM e.typed
JOIN ${parse_date} d ON r.referred_on IS NOT DISTINCT FROM d.referred_on
