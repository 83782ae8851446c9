-- Current plans checked against a 31-day horizon.
WITH cur AS (
    SELECT DISTINCT series_id, as_of, step, flag, revision FROM flag_plans
    QUALIFY revision = max(revision) OVER (PARTITION BY series_id, as_of)
)
SELECT series_id, as_of, max(revision) AS revision, count(*) AS n_steps,
       31 - count(*) FILTER (WHERE step BETWEEN 1 AND 31) AS missing_steps,
       count(*) FILTER (WHERE step NOT BETWEEN 1 AND 31) AS extra_steps,
       count(*) FILTER (WHERE step BETWEEN 1 AND 31 AND flag IS NULL) AS null_flags,
       CASE WHEN 31 - count(*) FILTER (WHERE step BETWEEN 1 AND 31) = 0
             AND count(*) FILTER (WHERE step NOT BETWEEN 1 AND 31) = 0
             AND count(*) FILTER (WHERE step BETWEEN 1 AND 31 AND flag IS NULL) = 0
            THEN 'ok' ELSE 'plan_mismatch' END AS status
FROM cur GROUP BY series_id, as_of
