"""Use DuckDB to check that approximate and model queries meet accuracy thresholds on the sample tables."""

import pytest

from mailtally import catalog
from tests.compare import run_sql

QUERIES = catalog.all_queries()

# Each statement returns true if the query output (the "result" table) meets its accuracy threshold.
ACCURACY_CHECKS = {
    "approx_unique_rollup": """
        WITH exact AS (
            SELECT period_type, period_start, valid_emails, unique_addresses AS n
            FROM ${quality_by_period}
            UNION ALL
            SELECT 'day', metric_date, valid_emails, unique_valid_emails FROM ${metrics_daily}
            UNION ALL
            SELECT 'all', min(first_seen), sum(occurrences), count(*) FROM ${email_history}
        )
        SELECT bool_and((abs(approx_unique - n) <= greatest(2, 0.05 * n)) IS TRUE)
        FROM result
        FULL JOIN (FROM exact WHERE n > 0) USING (period_type, period_start, valid_emails)
    """,
    "approx_request_uniques": """
        SELECT bool_and(
            (abs(approx_unique - unique_sendable) <= greatest(2, 0.05 * unique_sendable)) IS TRUE
        )
        FROM result
        FULL JOIN (
            FROM ${request_kpis} JOIN report_requests USING (request_id)
            WHERE NOT rejected AND coalesce(locator_pattern, '') = ''
        ) USING (request_id, valid)
    """,
    "approx_heavy_addresses": """
        WITH exact AS (SELECT *, sum(occurrences) OVER () AS n FROM ${address_counts})
        SELECT bool_and(
            if(
                valid_rows IS NULL,
                occurrences <= 0.001 * n,
                valid_rows = n
                AND occurrences >= 0.0005 * n
                AND abs(approx_occurrences - occurrences) <= 0.0005 * n
            ) IS TRUE
        )
        FROM result FULL JOIN exact USING (email)
    """,
    "approx_history_quantiles": """
        WITH ranks AS (
            SELECT
                pct,
                100 * avg((value < approx_value)::INT) AS below,
                100 * avg((value <= approx_value)::INT) AS up_to
            FROM (
                SELECT
                    *, if(measure_name = 'span_days', last_seen - first_seen, occurrences) AS value
                FROM result JOIN stored_history ON first_year = year(first_seen)
                WHERE last_seen IS NOT NULL
            )
            GROUP BY first_year, measure_name, pct
        )
        SELECT bool_and(below < up_to AND below <= pct + 0.2 AND up_to >= pct - 0.2) FROM ranks
    """,
    "approx_known_addresses": """
        SELECT
            bool_and(maybe_known IS TRUE) FILTER (is_known)
            AND avg((maybe_known IS NOT FALSE)::INT) FILTER (NOT is_known) < 0.01
        FROM (SELECT *, email IN (SELECT email FROM stored_history) AS is_known
              FROM ${address_counts})
        LEFT JOIN result USING (email, occurrences)
    """,
    "predict_bad_capture": """
        WITH rows AS (SELECT *, (address IS NULL)::INT AS bad FROM ${dated_contact_rows}),
        shares AS (
            SELECT agency, avg(bad) AS share FROM rows WHERE metric_date < '2025-09-01' GROUP BY 1
        )
        SELECT sum((bad - risk) ^ 2) < sum((bad - share) ^ 2)
        FROM rows
        JOIN result ON [rows.agency, rows.activation] = [result.agency, result.activation]
        JOIN shares ON rows.agency IS NOT DISTINCT FROM shares.agency
        WHERE metric_date >= '2025-09-01'
    """,
    "predict_opens": """
        WITH rows AS (SELECT *, (opens_value > 0)::INT AS hit FROM ${valid_contact_rows}),
        stages AS (
            SELECT activation, avg(hit) AS rate FROM rows
            WHERE metric_date < '2025-09-01' GROUP BY 1
        ),
        baseline AS (
            SELECT address AS email, max(rate) AS rate
            FROM rows JOIN stages ON rows.activation IS NOT DISTINCT FROM stages.activation
            WHERE metric_date >= '2025-09-01'
            GROUP BY address
        ),
        ranked AS (
            SELECT
                opened,
                rank() OVER (ORDER BY probability) + count(*) OVER (ORDER BY probability)
                    AS by_model,
                rank() OVER (ORDER BY rate) + count(*) OVER (ORDER BY rate) AS by_stage
            FROM result JOIN baseline USING (email)
        )
        SELECT sum(by_model) > sum(by_stage) FROM ranked WHERE opened
    """,
    "forecast_valid_emails": """
        WITH recent AS (
            SELECT agency, count(address) / 56 AS mean
            FROM ${contact_rows}
            WHERE DATE '2025-10-01' - metric_date BETWEEN 1 AND 56
            GROUP BY agency
        )
        SELECT sum((actual - forecast) ^ 2) <= 1.05 * sum((actual - coalesce(mean, 0)) ^ 2)
        FROM result LEFT JOIN recent ON result.agency IS NOT DISTINCT FROM recent.agency
    """,
}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("name", ACCURACY_CHECKS)
def test_query_meets_accuracy_threshold(spark, data_root, name, scale):
    data_dir = str(data_root / scale)
    result_df = QUERIES[name](spark, data_dir)
    _, check_rows = run_sql(
        catalog.expand_sql(ACCURACY_CHECKS[name]), data_dir, result=result_df
    )
    assert check_rows == [(True,)]
