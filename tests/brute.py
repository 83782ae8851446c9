"""Plain pandas/NumPy versions of the forecasting pipeline, one series at a time.

They follow the written rules step by step, without Spark, so the Spark jobs
can be checked against them on small tables.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd

DATE_RE = re.compile(r"^(\d{4}-\d{2}-\d{2})( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$")


def read_table(folder: str, name: str) -> pd.DataFrame:
    """A table with its timestamps as plain UTC times, as the tests' sessions return them."""
    table = pd.read_parquet(f"{folder}/{name}.parquet")
    for column in table.select_dtypes("datetimetz"):
        table[column] = table[column].dt.tz_convert("UTC").dt.tz_localize(None)
    return table


def parse_day(text):
    if text is None or (isinstance(text, float) and np.isnan(text)):
        return None
    m = DATE_RE.match(text.strip())
    if not m:
        return None
    try:
        return pd.Timestamp(m.group(1)).date()
    except ValueError:
        return None


def clean_facts(raw: pd.DataFrame) -> pd.DataFrame:
    facts = raw.drop_duplicates("row_id").copy()
    facts["day"] = facts["report_date"].map(parse_day)
    facts = facts[facts["day"].notna()].copy()
    facts["revenue"] = facts["revenue"].astype(float)
    return facts


def daily(raw: pd.DataFrame, keys=("series_id",)) -> pd.DataFrame:
    facts = clean_facts(raw)
    out = []
    for key, g in facts.groupby(list(keys) + ["day"], sort=True):
        cents = sum(int(round(v * 100)) for v in g["revenue"] if not np.isnan(v))
        flagged = g[g["flag"].notna()].sort_values("row_id")
        flag = None if flagged.empty else bool(flagged["flag"].iloc[0])
        out.append((*key, cents / 100.0, flag))
    return pd.DataFrame(out, columns=[*keys, "report_date", "revenue", "flag"])


def current_plans(plans: pd.DataFrame) -> pd.DataFrame:
    top = plans.groupby(["series_id", "as_of"])["revision"].transform("max")
    return plans[plans["revision"] == top].drop_duplicates(["series_id", "as_of", "step"])


def tree_predict(nodes: pd.DataFrame, base: float, left_on_equal: bool, x) -> float:
    total = base
    for tree_id, t in nodes.groupby("tree_id", sort=True):
        by_id = {r.node_id: r for r in t.itertuples()}
        n = by_id[0]
        while n.feature >= 0:
            v = x[n.feature]
            go_left = v <= n.threshold if left_on_equal else v < n.threshold
            n = by_id[n.left_id if go_left else n.right_id]
        total += n.value
    return total


def recurse(y, c, plan, model, lag_offset):
    y, c = list(y), list(c)
    out = []
    for p in plan:
        t = len(y)  # index of the value being predicted, 0-based
        x = [float(p)]
        for i in range(1, 31):
            x += [y[t - i - lag_offset], c[t - i - lag_offset]]
        v = model(np.array(x))
        out.append(v)
        y.append(v)
        c.append(float(p))
    return out


def status(hist: pd.DataFrame, plan: pd.DataFrame, horizon: int, lag_offset: int) -> str:
    steps = sorted(plan["step"].tolist())
    if steps != list(range(1, horizon + 1)) or plan["flag"].isna().any():
        return "plan_mismatch"
    if len(hist) < 30:
        return "too_few_rows"
    w = hist.tail(30 + lag_offset)
    if len(w) < 30 + lag_offset or w["flag"].isna().any():
        return "incomplete_window"
    return "ok"


SEGMENT_OF = {-1: "empty", 1: "1_2", 2: "1_2", 3: "3", 6: "6", 4: "others", 5: "others",
              7: "others", 8: "others", 9: "others"}


def segment_daily(raw: pd.DataFrame) -> pd.DataFrame:
    facts = raw.copy()
    facts["segment"] = facts["subscription_type"].map(lambda t: SEGMENT_OF.get(t) if pd.notna(t) else None)
    facts = facts[facts["segment"].notna()]
    return daily(facts, keys=("series_id", "segment"))


class Trees:
    """A tree model as nested dicts, walked one feature row at a time."""

    def __init__(self, nodes: pd.DataFrame, base: float, left_on_equal: bool):
        self.base, self.left_on_equal = base, left_on_equal
        self.trees = [{r.node_id: r for r in t.itertuples()} for _, t in nodes.groupby("tree_id", sort=True)]

    def __call__(self, x) -> float:
        total = self.base
        for tree in self.trees:
            n = tree[0]
            while n.feature >= 0:
                v = x[n.feature]
                go_left = v <= n.threshold if self.left_on_equal else v < n.threshold
                n = tree[n.left_id if go_left else n.right_id]
            total += n.value
        return total


class Network:
    """One-step LSTM segment network with its scaler, in NumPy."""

    def __init__(self, weights: pd.DataFrame, scaler):
        def gate(name):
            g = weights[(weights.layer == 0) & (weights.gate == name)].sort_values("unit")
            return np.stack(g["weights"].to_numpy()), g["bias"].to_numpy(), g["activation"].tolist()
        self.i, self.g, self.o = gate("i"), gate("g"), gate("o")
        head = weights[weights.gate == "dense"].iloc[0]
        self.head = (np.asarray(head["weights"]), head["bias"], head["activation"])
        self.center = np.asarray(scaler["x_center"])
        sc = np.asarray(scaler["x_scale"], dtype=float)
        self.scale = np.where(sc == 0, 1.0, sc)
        self.y_center, self.y_scale = scaler["y_center"], scaler["y_scale"]

    @staticmethod
    def act(name, z):
        return {"sigmoid": lambda v: 1 / (1 + np.exp(-v)), "tanh": np.tanh,
                "linear": lambda v: v, "relu": lambda v: np.maximum(v, 0)}[name](z)

    def __call__(self, x) -> float:
        xs = (np.asarray(x) - self.center) / self.scale
        def gate(g):
            w, b, a = g
            return np.array([self.act(a[u], w[u] @ xs + b[u]) for u in range(len(b))])
        h = gate(self.o) * np.tanh(gate(self.i) * gate(self.g))
        w, b, a = self.head
        return float(self.act(a, w @ h + b)) * self.y_scale + self.y_center


def as_floats(flags) -> list[float]:
    return [np.nan if v is None or pd.isna(v) else float(v) for v in flags]


def two_decimals(value) -> str | None:
    return None if value is None else f"{value:.2f}"


def figures(history: pd.DataFrame, plan: pd.DataFrame, model, last_actual: float | None) -> tuple:
    """The four formatted report figures of one ready series (a 31-day plan, stale lags)."""
    out = recurse(history.revenue.tolist(), as_floats(history.flag), plan.flag.astype(float).tolist(), model, 1)
    change = (out[0] / last_actual - 1) * 100 if last_actual else None
    return (two_decimals(out[0] / 1e6), two_decimals(out[1] / 1e6), two_decimals(sum(out[:7]) / 1e6), two_decimals(change))


def tree_model(read, model_id: str) -> Trees:
    m = read("tree_models").set_index("model_id").loc[model_id]
    nodes = read("tree_nodes")
    return Trees(nodes[nodes.model_id == model_id], m.base_score, m.left_on_equal)
