-- Distinct export rows with a readable date, NaN revenue as null.
WITH distinct_rows AS (
    SELECT * FROM revenue_facts QUALIFY row_number() OVER (PARTITION BY row_id) = 1
), facts AS (
    SELECT row_id, series_id, report_date AS report_date_text,
           CAST(try_strptime(regexp_extract(report_date,
                '^\s*(\d{4}-\d{2}-\d{2})( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\s*$', 1), '%Y-%m-%d') AS DATE)
               AS report_date,
           CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue,
           flag, subscription_type, offer_name, loaded_at
    FROM distinct_rows
)
SELECT row_id, series_id, report_date, revenue, flag, subscription_type, offer_name, loaded_at
FROM facts WHERE report_date IS NOT NULL
