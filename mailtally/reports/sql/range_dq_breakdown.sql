WITH slice AS ${report_slice},
contacts AS (SELECT email, created_at, '' AS opens, '' AS clicks FROM slice)
SELECT * FROM ${quality_reasons}
