-- Top five offers by revenue per month, ties by offer name.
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
), per AS (
    SELECT CAST(date_trunc('month', report_date) AS DATE) AS month,
           lower(regexp_replace(offer_name, '^\s+|\s+$', '', 'g')) AS offer,
           CAST(coalesce(sum(CAST(revenue AS DECIMAL(30, 2))), 0) AS DOUBLE) AS revenue, count(*) AS n_rows
    FROM facts
    WHERE report_date IS NOT NULL AND offer_name IS NOT NULL
      AND lower(regexp_replace(offer_name, '^\s+|\s+$', '', 'g')) <> ''
    GROUP BY ALL
)
SELECT month, CAST(rank AS INTEGER) AS rank, offer, revenue, n_rows FROM (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC, offer) AS rank FROM per)
WHERE rank <= 5
