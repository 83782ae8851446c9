-- The newest revision of every plan, identical rows once.
SELECT DISTINCT series_id, as_of, step, flag, revision FROM flag_plans
QUALIFY revision = max(revision) OVER (PARTITION BY series_id, as_of)
