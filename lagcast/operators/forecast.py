"""Readiness checks and recursive multi-day forecasts for many series at once.

A *run* asks for one forecast: ``series_id, as_of, horizon, lag_offset`` plus
whatever else the caller carries along (a model id, a request id).  For a run
with daily history ``y, c`` (revenue, flag as 1.0 / 0.0) of ``T`` rows before
``as_of`` and a plan of ``n`` flags, each step ``k`` (``t = T + k``) builds

    x = [plan[k], y[t-1-o], c[t-1-o], ..., y[t-30-o], c[t-30-o]]

scores ``y[t] = model(x)`` and appends ``(y[t], plan[k])`` to the history.  With
``lag_offset`` ``o = 1`` the newest actual is skipped, the stale-lag
convention models served by the daily job expect; ``o = 0`` uses ordinary lags.

Runs are forecast in parallel inside ordinary Spark tasks, by array arithmetic
over a batch of runs at a time; a model given as a column expression is one
``aggregate`` over the plan array of each run row.  The query plan does not
grow with the horizon, and only the history of each series is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lagcast import MAX_HORIZON, N_LAGS, SERIES
from lagcast.functions.columns import SEGMENTS, segment_rank
from lagcast.functions.networks import bind
from lagcast.functions.trees import PackedTrees, packed_scorer, walk_trees
from lagcast.operators.plans import plan_summary
from lagcast.operators.scoring import network_prediction
from lagcast.operators.series import feature_array
from lagcast.session import fold_partitions

ORIGIN = [SERIES, "as_of", "lag_offset"]
RUN = [SERIES, "as_of", "horizon", "lag_offset"]

# Readiness thresholds: whole-series history rows, and distinct dated fact
# rows a segmented forecast needs (30 days of 10 subscription types).
MIN_HISTORY_ROWS = 30
MIN_SEGMENTED_FACT_ROWS = 300


def check_horizon(horizon: int) -> None:
    """A horizon outside 1 to 44 days fails the job."""
    if horizon is None or not 1 <= int(horizon) <= MAX_HORIZON:
        raise ValueError(f"horizon must be between 1 and {MAX_HORIZON} days, got {horizon}")


def runs_for(series: DataFrame, as_of, horizon: int, lag_offset: int, **extra) -> DataFrame:
    """Runs of one setting for every series in ``series`` (a ``series_id`` column)."""
    check_horizon(horizon)
    out = (series.select(SERIES).distinct()
           .withColumn("as_of", F.lit(as_of).cast("date"))
           .withColumn("horizon", F.lit(horizon).cast("int"))
           .withColumn("lag_offset", F.lit(lag_offset).cast("int")))
    for name, value in extra.items():
        out = out.withColumn(name, F.lit(value))
    return out


def candidate_series(daily: DataFrame, current: DataFrame, as_of_dates: DataFrame) -> DataFrame:
    """``series_id, as_of``: series with history before ``as_of`` or a plan for it.

    ``as_of_dates`` is a short list of dates (one column ``as_of``), broadcast
    against each series' first day.
    """
    # The date list is bounded by the calendar days asked for, so it is
    # broadcast; the range condition then needs no shuffle of the series.
    first = daily.groupBy(SERIES).agg(F.min("report_date").alias("first_day"))
    with_history = (first.join(F.broadcast(as_of_dates), F.col("first_day") < F.col("as_of"))
                    .select(SERIES, "as_of"))
    with_plan = current.join(F.broadcast(as_of_dates), "as_of").select(SERIES, "as_of")
    return with_history.unionByName(with_plan).distinct()


def history_state(daily: DataFrame, origins: DataFrame, keys: list[str] = ORIGIN) -> DataFrame:
    """Per origin with history: ``history_rows`` before ``as_of``, their ``n_facts`` and the
    trailing ``window`` of the last ``30 + lag_offset`` rows, oldest first.

    Each series becomes one array of its days, which every origin cuts at its
    own date.  So the daily rows are shuffled once and not repeated per
    origin: the work grows with the history plus the origins.
    """
    series = [k for k in keys if k not in ("as_of", "lag_offset")]
    values = ["report_date", "revenue", "flag"]
    counted = "n_rows" in daily.columns
    if counted:
        so_far = Window.partitionBy(*series).orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
        daily = daily.withColumn("n_facts", F.sum("n_rows").over(so_far))
        values.append("n_facts")
    days = daily.groupBy(*series).agg(F.sort_array(F.collect_list(F.struct(*values))).alias("days"))
    size = F.lit(N_LAGS) + F.col("lag_offset")
    past = (origins.join(days, SERIES).withColumn("history_rows", rows_before("days", "as_of")).where("history_rows > 0"))
    window = F.slice("days", F.greatest(F.col("history_rows") - size, F.lit(0)) + 1, F.least(F.col("history_rows"), size))
    cut = F.transform(window, lambda d: F.struct(*[d[v].alias(v) for v in values[:3]]))
    facts = [F.element_at("days", F.col("history_rows"))["n_facts"].alias("n_facts")] if counted else []
    return past.select(*keys, F.col("history_rows").cast("bigint").alias("history_rows"), cut.alias("window"), *facts)


def rows_before(days: str, day: str) -> Column:
    """How many of the dated ``days``, sorted by ``report_date``, lie before ``day``, by binary search."""
    def halve(span, _):
        middle = F.floor((span["low"] + span["high"]) / 2).cast("int")
        earlier = F.get(F.col(days), middle)["report_date"] < F.col(day)
        return (F.when(span["low"] >= span["high"], span)
                .when(earlier, F.struct((middle + 1).alias("low"), span["high"].alias("high")))
                .otherwise(F.struct(span["low"].alias("low"), middle.alias("high"))))

    # 2^20 days are more than any calendar holds.
    start = F.struct(F.lit(0).alias("low"), F.size(days).alias("high"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(20)), start, halve)["low"]


def window_complete(window: Column, lag_offset: Column) -> Column:
    """A window is complete when it has ``30 + lag_offset`` rows and no null flag."""
    return ((F.size(window) >= F.lit(N_LAGS) + lag_offset)
            & ~F.exists(window, lambda e: e["flag"].isNull()))


def segment_windows(segment_daily: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run origin and segment: history rows and trailing window."""
    return history_state(segment_daily, runs.select(*ORIGIN).distinct(), [*ORIGIN, "segment"])


def readiness(daily: DataFrame, current: DataFrame, runs: DataFrame,
              segment_daily: DataFrame | None = None,
              windows: DataFrame | None = None) -> DataFrame:
    """Status of every run, checked in order.

    ``plan_mismatch`` unless the current plan has exactly steps 1 to horizon
    with non-null flags; ``too_few_rows`` with fewer than 30 history rows (or,
    when ``segment_daily`` is given, fewer than 300 distinct dated fact rows);
    ``incomplete_window`` when the trailing window (of every segment, in the
    segmented case) is short or holds a null flag; otherwise ``ok``.

    The result is the runs with ``status``, ``history_rows``, ``plan_steps``,
    the whole-series ``window`` and the step-ordered ``plan``.  ``windows``
    may pass :func:`segment_windows` already built for these runs.
    """
    origins = runs.select(*ORIGIN).distinct()
    hist = history_state(daily, origins)
    plan = plan_summary(current, runs.select(SERIES, "as_of", "horizon").distinct())
    out = (runs.join(hist, ORIGIN, "left")
           .join(plan, [SERIES, "as_of", "horizon"], "left")
           .withColumn("history_rows", F.coalesce("history_rows", F.lit(0)).cast("bigint"))
           .withColumn("window", F.coalesce("window", F.array().cast(hist.schema["window"].dataType))))
    lo = F.col("lag_offset")
    if segment_daily is None:
        too_few = F.col("history_rows") < MIN_HISTORY_ROWS
        incomplete = ~window_complete(F.col("window"), lo)
    else:
        seg = windows if windows is not None else segment_windows(segment_daily, runs)
        complete = (seg.where(window_complete(F.col("window"), lo) & F.col("segment").isin(SEGMENTS))
                    .groupBy(*ORIGIN).agg(F.count("*").alias("complete_segments")))
        out = out.join(complete, ORIGIN, "left")
        too_few = F.coalesce(F.col("n_facts"), F.lit(0)) < MIN_SEGMENTED_FACT_ROWS
        incomplete = F.coalesce(F.col("complete_segments"), F.lit(0)) < len(SEGMENTS)
    return out.withColumn("status", first_failed_check(too_few, incomplete))


def first_failed_check(too_few: Column, incomplete: Column) -> Column:
    """The status of a run whose plan was judged in ``plan_ok``: its first failing check, or ``ok``."""
    return (F.when(~F.coalesce(F.col("plan_ok"), F.lit(False)), "plan_mismatch")
            .when(too_few, "too_few_rows").when(incomplete, "incomplete_window").otherwise("ok"))


def require_ready(ready: DataFrame) -> None:
    """Raise ``ValueError`` if any run is not ready, naming the first few and what they lack."""
    faults = ready.where(F.col("status") != "ok").select(SERIES, "as_of", "status").orderBy(SERIES, "as_of").head(10)
    if faults:
        raise ValueError("not ready to forecast: " + ", ".join(f"{s} on {day}: {status}" for s, day, status in faults))


def feature_slot(j: int, revenues: Column, flags: Column, planned: Column, lag_offset) -> Column:
    """Feature slot ``j`` of the next step, read from the end of the state arrays."""
    if j == 0:
        return planned
    i = (j + 1) // 2
    back = -(i + lag_offset) if isinstance(lag_offset, int) else -(F.lit(i) + lag_offset)
    return F.try_element_at(revenues if j % 2 == 1 else flags, F.lit(back) if isinstance(back, int) else back)


def dynamic_slot(f: Column, revenues: Column, flags: Column, planned: Column, lag_offset) -> Column:
    """Feature slot ``f`` (an int column) of the next step, read from the state arrays."""
    lo = F.lit(lag_offset) if isinstance(lag_offset, int) else lag_offset
    back = -(F.floor((f + 1) / 2).cast("int") + lo)
    return (F.when(f == 0, planned)
            .when(f % 2 == 1, F.try_element_at(revenues, back))
            .otherwise(F.try_element_at(flags, back)))


def recursive_forecast(state: DataFrame, predict: Callable[[Callable[[int], Column]], Column],
                       lag_offset=None) -> DataFrame:
    """Add ``forecast``: the recursion over each row's ``plan`` array.

    ``state`` holds ``revenues`` and ``flags`` (the trailing window, oldest
    first, flags as 1.0 / 0.0) and ``plan``.  ``predict(slot, dslot)`` is the
    model as an expression of the feature slots, where ``slot(j)`` takes a
    Python int and ``dslot(f)`` an int column; it may also read other columns
    of the row, such as packed model parameters.  ``lag_offset`` is an int or,
    by default, the row's ``lag_offset`` column.
    """
    lo = F.col("lag_offset") if lag_offset is None else lag_offset

    def step(acc, planned):
        revs, flgs = acc["revs"], acc["flgs"]
        y = predict(lambda j: feature_slot(j, revs, flgs, planned, lo),
                    lambda f: dynamic_slot(f, revs, flgs, planned, lo))
        return F.struct(F.concat(revs, F.array(y.cast("double"))).alias("revs"),
                        F.concat(flgs, F.array(planned)).alias("flgs"))

    init = F.struct(F.col("revenues").alias("revs"), F.col("flags").alias("flgs"))
    out = F.aggregate("plan", init, step)
    spread = state.repartition(fold_partitions(state.sparkSession))
    return spread.withColumn("forecast", F.slice(out["revs"], F.size("revenues") + 1, F.size("plan")))


def window_state(ready: DataFrame) -> DataFrame:
    """State arrays of a ready run: window revenues and flags as doubles."""
    return (ready.withColumn("revenues", F.transform("window", lambda e: e["revenue"]))
            .withColumn("flags", F.transform("window", lambda e: e["flag"].cast("double"))))


def explode_steps(forecasts: DataFrame, keys: list[str], value: str = "forecast") -> DataFrame:
    """One row per forecast step, dated: step 1 is the as-of date itself.

    The outer form keeps Catalyst from inferring a non-empty-array filter on
    the forecast and pushing it below, which would run the fold twice.
    """
    return (forecasts.select(*keys, F.posexplode_outer("forecast").alias("pos", value))
            .where(F.col("pos").isNotNull())
            .withColumn("step", (F.col("pos") + 1).cast("int"))
            .withColumn("forecast_date", F.date_add("as_of", F.col("pos")))
            .drop("pos"))


def forecast_trees(daily: DataFrame, current: DataFrame, runs: DataFrame, models: PackedTrees,
                   keys: list[str] | None = None, ready: DataFrame | None = None) -> DataFrame:
    """Tree-ensemble forecast of every ready run: ``keys, step, forecast_date, forecast``.

    ``runs`` name their model in ``model_id``; ``models`` are the packed
    models (:func:`lagcast.functions.trees.pack_trees`).  Each step scores all runs of an
    Arrow batch at once, with the arithmetic of :func:`tree_predictor` in the same order.
    ``ready`` may pass readiness rows already computed for these runs.
    """
    keys = keys or list(runs.columns)
    if ready is None:
        ready = readiness(daily, current, runs)
    state = window_state(ready.where((F.col("status") == "ok") & F.col("model_id").isin(list(models.packed))))
    scorers = {model_id: packed_scorer(model) for model_id, model in models.packed.items()}
    return explode_steps(_forecast_batches(state, lambda x, model_id: scorers[model_id](x), keys, "model_id"), keys)


def tree_predictor(slot, dslot, depth: int | None = None) -> Column:
    """The packed tree model of the row, on the step's feature row built once."""
    x = F.array(*[slot(j) for j in range(2 * N_LAGS + 1)])
    return bind(x, lambda xv: walk_trees(lambda f: F.get(xv, f), depth))


def segment_state(segment_daily: DataFrame, ready: DataFrame, networks: DataFrame,
                  windows: DataFrame | None = None) -> DataFrame:
    """One state row per ready run and segment, with that segment's network attached."""
    seg = windows if windows is not None else segment_windows(segment_daily, ready)
    seg = seg.drop("history_rows")
    return (ready.drop("window").join(seg, ORIGIN)
            .join(F.broadcast(networks), F.col("segment") == F.col("model_id"))
            .transform(window_state))


def forecast_segments(daily: DataFrame, segment_daily: DataFrame, current: DataFrame,
                      runs: DataFrame, networks: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Each ready run's per-segment predictions: ``keys, segment, step, forecast_date, prediction``.

    ``networks`` is the packed network table (:func:`lagcast.sources.models.pack_networks`).
    """
    keys = keys or list(runs.columns)
    windows = segment_windows(segment_daily, runs)
    ready = (readiness(daily, current, runs, segment_daily, windows)
             .where(F.col("status") == "ok"))
    models = {r["model_id"]: r.asDict() for r in networks.collect()}  # one row per segment
    state = segment_state(segment_daily, ready, networks.select("model_id"), windows)

    def predict(x, segment):
        return np.ma.masked_invalid(network_prediction(models[segment], x))

    fc = _forecast_batches(state, predict, [*keys, "segment"], "segment")
    return explode_steps(fc, [*keys, "segment"], "prediction")


def sum_segments(predictions: DataFrame, keys: list[str]) -> DataFrame:
    """Per run and step, the sum of the five segment predictions, added in segment order.

    Steps are matched by number; a step lacking any segment gives no row.
    """
    parts = F.array_sort(F.collect_list(F.struct(segment_rank("segment").alias("r"),
                                                 F.col("prediction").alias("p"))))
    return (predictions.where(F.col("segment").isin(SEGMENTS))
            .groupBy(*keys, "step", "forecast_date")
            .agg(parts.alias("parts"))
            .where(F.size("parts") == len(SEGMENTS))
            .withColumn("forecast", F.aggregate("parts", F.lit(0.0), lambda s, e: s + e["p"]))
            .drop("parts"))


def forecast_segmented(daily: DataFrame, segment_daily: DataFrame, current: DataFrame,
                       runs: DataFrame, networks: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Five-segment network forecast of every ready run, summed per step."""
    keys = keys or list(runs.columns)
    return sum_segments(forecast_segments(daily, segment_daily, current, runs, networks, keys), keys)


def forecast_with(state: DataFrame, model, keys: list[str]) -> DataFrame:
    """The recursion of :func:`recursive_forecast` with a caller-supplied Python model.

    ``model`` maps a 2-D NumPy array of feature rows (61 columns, slots as in
    the built-in models) to one prediction per row.  It runs on Arrow batches
    of state rows, all series of a batch scored together at each step, so it
    is called ``horizon`` times per batch rather than once per series and day.
    """
    return _forecast_batches(state, lambda x, _: model(x), keys)


def _forecast_batches(state: DataFrame, predict, keys: list[str], label: str | None = None) -> DataFrame:
    """``keys`` and ``forecast`` of every state row, a batch of rows scored together at each step.

    ``predict`` takes the feature rows of one value of column ``label`` and that value (all rows and
    None without a label); entries it masks become null.
    """
    schema = T.StructType([*[state.schema[k] for k in keys], T.StructField("forecast", T.ArrayType(T.DoubleType()))])
    lags = np.arange(1, N_LAGS + 1)

    def matrix(column, width: int):
        """The lists of ``column`` as rows of equal width, NaN where they end, and their lengths."""
        sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(int)
        out = np.full((len(sizes), int(sizes.max()) + width), np.nan)
        out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
        return out, sizes

    def run(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            plan, horizon = matrix(batch.column("plan"), 0)
            y, known = matrix(batch.column("revenues"), plan.shape[1])
            c, _ = matrix(batch.column("flags"), plan.shape[1])
            absent = np.zeros(y.shape, dtype=bool)
            offset = batch.column("lag_offset").to_numpy(zero_copy_only=False).astype(int)
            labels = batch.column(label).to_numpy(zero_copy_only=False) if label else np.full(batch.num_rows, None)
            for k in range(plan.shape[1]):
                rows = np.nonzero(horizon > k)[0]
                t = known[rows] + k
                idx = t[:, None] - lags[None, :] - offset[rows][:, None]
                x = np.empty((len(rows), 2 * N_LAGS + 1))
                x[:, 0] = plan[rows, k]
                x[:, 1::2] = y[rows[:, None], idx]
                x[:, 2::2] = c[rows[:, None], idx]
                for name in set(labels[rows]):
                    own = labels[rows] == name if label else slice(None)
                    scored = np.ma.asarray(predict(x[own], name)).astype(float).reshape(-1)
                    y[rows[own], t[own]] = scored.filled(np.nan)
                    absent[rows[own], t[own]] = np.ma.getmaskarray(scored)
                c[rows, t] = plan[rows, k]
            at = np.arange(y.shape[1])
            ahead = (at >= known[:, None]) & (at < (known + horizon)[:, None])
            ends = np.concatenate([[0], np.cumsum(horizon)]).astype(np.int32)
            forecast = pa.ListArray.from_arrays(pa.array(ends), pa.array(y[ahead], mask=absent[ahead]))
            yield pa.RecordBatch.from_arrays([*[batch.column(key) for key in keys], forecast], [*keys, "forecast"])

    needed = dict.fromkeys([*keys, "revenues", "flags", "plan", "lag_offset", *([label] if label else [])])
    return state.select(*needed).repartition(fold_partitions(state.sparkSession)).mapInArrow(run, schema)
