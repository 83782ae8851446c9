-- Per-series data quality counts of the raw export.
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
), raw AS (
    SELECT series_id, count(*) AS raw_rows, count(*) - count(DISTINCT row_id) AS repeated_rows
    FROM revenue_facts GROUP BY series_id
), per AS (
    SELECT series_id, count(*) FILTER (WHERE report_date IS NULL) AS bad_dates,
           count(*) FILTER (WHERE revenue IS NULL) AS null_revenue,
           count(*) FILTER (WHERE revenue < 0) AS negative_revenue,
           count(*) FILTER (WHERE flag IS NULL) AS null_flag,
           count(*) FILTER (WHERE subscription_type IS NULL
                            OR subscription_type NOT IN (-1, 1, 2, 3, 4, 5, 6, 7, 8, 9)) AS unmapped_type,
           min(report_date) AS first_day, max(report_date) AS last_day,
           count(DISTINCT report_date) AS days_with_data
    FROM facts GROUP BY series_id
)
SELECT series_id, raw_rows, repeated_rows, bad_dates, null_revenue, negative_revenue, null_flag,
       unmapped_type, first_day, last_day, days_with_data,
       coalesce(last_day - first_day + 1 - days_with_data, 0) AS missing_days
FROM raw JOIN per USING (series_id)
