-- Monthly revenue per series and subscription type, null type its own group.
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
SELECT series_id, CAST(date_trunc('month', report_date) AS DATE) AS month, subscription_type,
       CAST(coalesce(sum(CAST(revenue AS DECIMAL(30, 2))), 0) AS DOUBLE) AS revenue,
       count(*) AS n_rows, count(*) FILTER (WHERE revenue IS NULL) AS n_null_revenue
FROM facts WHERE report_date IS NOT NULL GROUP BY ALL
