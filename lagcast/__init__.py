"""lagcast: daily revenue forecasting for many business series on Apache Spark.

Raw revenue export rows are cleaned, rolled up to one row per series and day,
lagged, forecast recursively with a boosted tree ensemble or five per-segment
recurrent networks under a planned on/off driver flag, and turned into
headline figures, chart data and per-recipient report rows.  Every step is a
DataFrame transformation, so all series are handled in one Spark job.
"""

SERIES = "series_id"
N_LAGS = 30
N_FEATURES = 2 * N_LAGS + 1
MAX_HORIZON = 44
