WITH domains AS ${domain_sizes},
leaders AS (FROM domains ORDER BY valid_rows DESC, domain LIMIT 10)
SELECT d.*, l.domain AS suggested_domain, levenshtein(d.domain, l.domain)::INT AS distance
FROM domains d, leaders l
WHERE d.domain NOT IN (SELECT domain FROM leaders) AND distance <= 2
QUALIFY row_number() OVER (PARTITION BY d.domain ORDER BY distance, l.valid_rows DESC, l.domain) = 1
