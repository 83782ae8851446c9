-- Clean fact rows with their subscription segment; unmapped types left out.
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
), segmented AS (
    SELECT row_id, series_id, report_date, subscription_type,
           CASE WHEN subscription_type = -1 THEN 'empty'
                WHEN subscription_type IN (1, 2) THEN '1_2'
                WHEN subscription_type = 3 THEN '3'
                WHEN subscription_type = 6 THEN '6'
                WHEN subscription_type IN (4, 5, 7, 8, 9) THEN 'others' END AS segment,
           revenue, flag
    FROM facts WHERE report_date IS NOT NULL
)
SELECT * FROM segmented WHERE segment IS NOT NULL
