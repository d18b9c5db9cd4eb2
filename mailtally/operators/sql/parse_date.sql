WITH texts AS (SELECT DISTINCT referred_on, trim(referred_on, ' ') AS bare FROM referrals),
iso AS (
    SELECT
        referred_on,
        CASE
            WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2})?')
                THEN bare[1:10]
            WHEN regexp_full_match(bare, '\d\d/\d\d/\d{4}( ([01]\d|2[0-3]):[0-5]\d)?')
                THEN bare[7:10] || '-' || bare[4:5] || '-' || bare[1:2]
        END AS iso_day
    FROM texts
)
SELECT
    referred_on,
    CASE WHEN iso_day NOT LIKE '0000%' THEN TRY_CAST(iso_day AS DATE) END AS parsed_day
FROM iso
