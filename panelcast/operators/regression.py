"""Pooled linear models fitted from distributed triangular factors.

For every year each task reduces its rows [1, x, labels] to a triangular QR
factor, which keeps the full precision of the rows.  The factors of a year merge
into one per label, and a fold stacks those of its training years; each
fit is then solved on an executor: least squares of minimum norm, ridge, lasso
and elastic net.  No rows and no factors reach the driver.  Predictions join
the small, bounded table of coefficients to the test rows.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.panel import area_window

FIT_KEY = ("target", "horizon", "fold")
BLOCK = 1024
#: Parts that the rows of a year are split into, each reduced in one task; also the fan-in of the merge.
YEAR_PARTS = 64
#: Singular values of unit-length columns below this share of the largest count as zero.
RANK_TOLERANCE = 1e-11
#: Largest duality gap of a lasso or elastic-net fit, relative to its objective.
GAP = 1e-7


def feature_array(columns: Sequence[str]):
    """The feature vector as array<double>, NULL read as 0."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns])


def labelled_panel(feature_panel: DataFrame, features: Sequence[str], targets: Sequence[str],
                   horizons: Sequence[int]) -> tuple[DataFrame, list[tuple[str, int]]]:
    """Panel rows with the feature vector ``x`` and one label column per (target, horizon)."""
    w = area_window()
    specs = [(t, h) for t in targets for h in horizons]
    lp = feature_panel.select(
        "iso3", "year", feature_array(features).alias("x"),
        *[F.lead(F.col(t), h).over(w).alias(f"_l{i}") for i, (t, h) in enumerate(specs)],
    )
    return lp, specs


def labelled_rows(lp: DataFrame, specs: Sequence[tuple[str, int]]) -> DataFrame:
    """(target, horizon, iso3, year, label, x) of every labelled row, without moving any row to another task."""
    labels = [F.struct(F.lit(t).alias("target"), F.lit(h).alias("horizon"), F.col(f"_l{i}").alias("label")) for i, (t, h) in enumerate(specs)]
    return lp.select("iso3", "year", "x", F.inline(F.array(*labels))).where("label IS NOT NULL").select("target", "horizon", "iso3", "year", "label", "x")


def fold_test_rows(lp: DataFrame, specs: Sequence[tuple[str, int]], folds: DataFrame) -> DataFrame:
    """(target, horizon, fold, iso3, year, label, x): the labelled rows of every fold's test year."""
    # Bounded by targets x horizons x folds.
    tested = F.broadcast(folds.select("target", "horizon", "fold", F.col("test_year").alias("year")))
    return labelled_rows(lp, specs).join(tested, ["target", "horizon", "year"]).select("target", "horizon", "fold", "iso3", "year", "label", "x")


def one_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The coefficients of several models with a ``model`` column, so that one pass predicts with all of them."""
    return reduce(DataFrame.unionByName, [t.withColumn("model", F.lit(m)) for m, t in tables.items()])


def sum_blocks(blocks: DataFrame, key: Sequence[str]) -> DataFrame:
    """Element-wise sum of the ``m`` arrays per (key, block), JVM-side.

    A group holds at most one block per task (or per year when summing years
    into folds), so its size is bounded by the partition or period count.
    """
    zero = F.array_repeat(F.lit(0.0), F.size(F.element_at(F.col("_parts"), 1)))
    return blocks.groupBy(*key, "block").agg(F.collect_list("m").alias("_parts")).select(
        *key, "block",
        F.aggregate("_parts", zero, lambda acc, a: F.zip_with(acc, a, lambda u, v: u + v)).alias("m"),
    )


def moments_by_key(df: DataFrame, key: Sequence[str], p: int) -> DataFrame:
    """Moment blocks per key of rows carrying ``x`` (array of length p) and ``y``."""
    key = list(key)
    iu = np.triu_indices(p)
    size = BLOCK

    def block(batches):
        acc: dict[tuple, np.ndarray] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            for k, g in pdf.groupby(key, sort=False):
                x = np.vstack(g["x"].to_numpy()).astype("float64")
                y = g["y"].to_numpy(dtype="float64")
                vec = np.concatenate(([len(y), y.sum(), y @ y], x.sum(axis=0), x.T @ y, (x.T @ x)[iu]))
                k = k if isinstance(k, tuple) else (k,)
                acc[k] = acc[k] + vec if k in acc else vec
        rows = [(*k, b // size, v[b : b + size]) for k, v in acc.items() for b in range(0, len(v), size)]
        if rows:
            yield pd.DataFrame(rows, columns=[*key, "block", "m"])

    key_schema = ", ".join(f"{c} {t}" for c, t in df.select(*key).dtypes)
    blocks = df.select(*key, "x", "y").mapInPandas(block, f"{key_schema}, block int, m array<double>")
    return sum_blocks(blocks, key)


def unpack(m: np.ndarray, p: int):
    """Centred moments (n, mean x, mean y, Sxx, Sxy) from a moment vector."""
    n, sy = m[0], m[1]
    sx = m[3 : 3 + p]
    xty = m[3 + p : 3 + 2 * p]
    xtx = np.zeros((p, p))
    xtx[np.triu_indices(p)] = m[3 + 2 * p :]
    xtx = xtx + np.triu(xtx, 1).T
    mx, my = sx / n, sy / n
    sxx = xtx - n * np.outer(mx, mx)
    sxy = xty - n * mx * my
    return n, mx, my, sxx, sxy


def fit_ridge(mom: DataFrame, p: int, penalty: float = 1.0, key: Sequence[str] = FIT_KEY) -> DataFrame:
    """Ridge fit of every key from the moments of a few features, one group of moment blocks per fit."""
    from panelcast.session import ship_package

    key = list(key)
    ship_package(mom.sparkSession)
    key_schema = ", ".join(f"{c} {t}" for c, t in mom.select(*key).dtypes)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        from panelcast.operators.regression import unpack

        pdf = pdf.sort_values("block")
        vec = np.concatenate([np.asarray(v, dtype="float64") for v in pdf["m"]])
        n, mx, my, sxx, sxy = unpack(vec, p)
        b = np.linalg.solve(sxx + penalty * np.eye(p), sxy)
        row = {c: pdf[c].iloc[0] for c in key}
        row["intercept"] = float(my - mx @ b)
        row["coef"] = [float(v) for v in b]
        return pd.DataFrame([row])

    return mom.groupBy(*key).applyInPandas(solve, f"{key_schema}, intercept double, coef array<double>")


def predict(test: DataFrame, coefs: DataFrame, key: Sequence[str] = FIT_KEY) -> DataFrame:
    """prediction = intercept + x . coef for each test row (coefficients broadcast)."""
    j = test.join(F.broadcast(coefs), list(key))
    dot = F.aggregate(F.zip_with("x", "coef", lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
    return j.withColumn("prediction", F.col("intercept") + dot)


def fold_predictions(lp: DataFrame, specs: Sequence[tuple[str, int]], folds: DataFrame, coefs: DataFrame, key: Sequence[str] = FIT_KEY) -> DataFrame:
    """Every labelled row of a fold's test years with the prediction of the fold's fit.

    Gives the ``key``, the ``model`` if ``coefs`` names it, iso3, year, label and
    prediction.  ``folds`` may hold a ``test_end_year`` beside the ``test_year``.
    Rows stay where they are, and all fits of a year take them in one product.
    """
    names = [*key, *(c for c in coefs.columns if c == "model")]
    last = "test_end_year" if "test_end_year" in folds.columns else "test_year"
    tested = F.broadcast(folds.select(*key, F.col("test_year").alias("first"), F.col(last).alias("last")))
    # Bounded by targets x horizons x folds x models.
    fits = coefs.join(tested, list(key)).toArrow()
    tags = [fits.column(c).combine_chunks() for c in names]
    first, last, intercept = (fits.column(c).to_numpy() for c in ("first", "last", "intercept"))
    slopes = np.array(fits.column("coef").to_pylist(), "float64")
    place = {spec: i for i, spec in enumerate(specs)}
    of = np.array([place[spec] for spec in zip(fits.column("target").to_pylist(), fits.column("horizon").to_pylist())], np.int64)
    labels = [f"_l{i}" for i in range(len(specs))]
    columns = [*names, "iso3", "year", "label", "prediction"]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            years = batch.column("year").to_numpy()
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(years), -1)
            known = np.stack([batch.column(c).is_valid().to_numpy(zero_copy_only=False) for c in labels], axis=1)
            label = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype("float64") for c in labels], axis=1)
            for year in np.unique(years):
                rows, fitted = np.flatnonzero(years == year), np.flatnonzero((first <= year) & (year <= last))
                row, fit = np.nonzero(known[np.ix_(rows, of[fitted])])
                predicted = (x[rows] @ slopes[fitted].T + intercept[fitted])[row, fit]
                row, fit = rows[row], fitted[fit]
                found = [*(tag.take(pa.array(fit)) for tag in tags), *(batch.column(c).take(pa.array(row)) for c in ("iso3", "year"))]
                yield pa.RecordBatch.from_arrays([*found, pa.array(label[row, of[fit]]), pa.array(predicted)], columns)

    spans = sorted(set(zip(first.tolist(), last.tolist())))
    rows = lp.where(reduce(Column.__or__, [F.col("year").between(a, b) for a, b in spans], F.lit(False))).select("iso3", "year", "x", *labels)
    types = "".join(f"{c} {t}, " for c, t in coefs.select(*names).dtypes)
    return rows.mapInArrow(score, f"{types}iso3 string, year int, label double, prediction double")


def feature_moments(lp: DataFrame, p: int) -> tuple[np.ndarray, np.ndarray]:
    """Population mean and std of each feature position (a one-row statistic per position)."""
    stats = (
        lp.select(F.posexplode("x").alias("i", "v"))
        .groupBy("i").agg(F.avg("v").alias("m"), F.stddev_pop("v").alias("s"))
        .collect()
    )
    mean, std = np.zeros(p), np.ones(p)
    for r in stats:
        mean[r["i"]] = r["m"]
        std[r["i"]] = r["s"] if r["s"] else 1.0
    return mean, std


def centre_features(lp: DataFrame, p: int) -> DataFrame:
    """Subtract each feature position's global mean from ``x``.

    Moments accumulated from raw values lose every significant digit when a
    feature's level dwarfs its spread (X'X - n m m' cancels); centring first
    keeps them exact enough for the solvers.  Fits stay the same up to the
    intercept, which absorbs the shift.
    """
    mean, _ = feature_moments(lp, p)
    shift = F.array(*[F.lit(float(v)) for v in mean])
    return lp.withColumn("x", F.zip_with("x", shift, lambda a, b: a - b))


def random_fourier_features(lp: DataFrame, p: int, dim: int = 200, seed: int = 42,
                            gamma: float | None = None) -> DataFrame:
    """Replace ``x`` by random Fourier features of the standardized x (RBF kernel approximation).

    z = sqrt(2/D) cos(W x + b) with W ~ N(0, 2 gamma) and b ~ U(0, 2 pi)
    (Rahimi and Recht, 2007); ridge on z approximates kernel regression
    with squared loss.  The D x p projection is fixed by the seed.
    """
    mean, std = feature_moments(lp, p)
    g = gamma if gamma is not None else 1.0 / p
    rng = np.random.default_rng(seed)
    w = rng.normal(scale=np.sqrt(2.0 * g), size=(dim, p))
    b = rng.uniform(0.0, 2.0 * np.pi, size=dim)
    scale = np.sqrt(2.0 / dim)
    other = [c for c in lp.columns if c != "x"]
    schema = ", ".join(f"{c} {t}" for c, t in lp.select(*other).dtypes) + ", x array<double>"

    def project(batches):
        for pdf in batches:
            x = (np.vstack(pdf["x"].to_numpy()).astype("float64") - mean) / std
            z = scale * np.cos(x @ w.T + b)
            out = pdf[other].copy()
            out["x"] = list(z)
            yield out

    return lp.mapInPandas(project, schema)


def triangle(rows: np.ndarray) -> np.ndarray:
    """The triangular QR factor of ``rows``, or ``rows`` itself where that is smaller."""
    return np.linalg.qr(rows, mode="r") if len(rows) > rows.shape[1] else rows


def shortest_solution(a: np.ndarray, c: np.ndarray) -> np.ndarray:
    """The shortest z with a' z = c, for ``a`` of full column rank whose rows may differ by many orders of magnitude.

    Householder steps on rows from large to small, always taking the longest
    remaining column first, keep every row's own relative precision.
    """
    n, k = a.shape
    rows = np.argsort(-np.abs(a).max(axis=1), kind="stable")
    a, columns, steps = a[rows].copy(), np.arange(k), []
    for j in range(k):
        longest = j + int(np.argmax((a[j:, j:] ** 2).sum(axis=0)))
        a[:, [j, longest]], columns[[j, longest]] = a[:, [longest, j]], columns[[longest, j]]
        v = a[j:, j].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        v /= np.abs(v).max()
        factor = 2 / (v @ v)
        a[j:, j:] -= np.outer(factor * v, v @ a[j:, j:])
        steps.append((factor, v))
    y = np.zeros(n)
    for j in range(k):
        y[j] = (c[columns[j]] - a[:j, j] @ y[:j]) / a[j, j]
    for j in reversed(range(k)):
        factor, v = steps[j]
        y[j:] -= factor * v * (v @ y[j:])
    z = np.empty(n)
    z[rows] = y
    return z


def equal_columns(a: np.ndarray) -> np.ndarray:
    """Per column of ``a`` the first column that equals it up to rounding."""
    size = np.linalg.norm(a, axis=0)
    unit, first = a / np.where(size > 0, size, 1.0), np.arange(len(size))
    for i, j in zip(*np.nonzero(np.triu(unit.T @ unit > 1 - 1e-12, 1))):
        if first[j] == j and first[i] == i and np.linalg.norm(a[:, i] - a[:, j]) <= 1e-12 * size[i]:
            first[j] = i
    return first


def sharing_slopes(solve: Callable[..., np.ndarray], a: np.ndarray, *rest) -> np.ndarray:
    """``solve(a, *rest)`` for a solver that seeks short slopes, with exactly the same slope for equal columns.

    Later rows may tell such columns apart, so that their slopes must not differ by rounding.
    """
    first = equal_columns(a)
    copies = np.bincount(first, minlength=len(first))
    alone = np.flatnonzero(copies)
    b = np.zeros(len(first))
    # One column longer by the root of n stands for n equal ones: the squares of their slopes add up to its own.
    b[alone] = solve(a[:, alone] * np.sqrt(copies[alone]), *rest) / np.sqrt(copies[alone])
    return b[first]


def solve_min_norm(a: np.ndarray, c: np.ndarray) -> np.ndarray:
    """The shortest of the vectors b that minimise |c - a b|.

    The rank is taken with columns at unit length, so that small features count
    as much as large ones; the shortest vector is then sought in the features'
    own units.
    """
    size = np.linalg.norm(a, axis=0)
    used = size > 0
    b = np.zeros(len(size))
    if not used.any():
        return b
    scale = size[used]
    u, s, vt = np.linalg.svd(a[:, used] / scale, full_matrices=False)
    rank = int((s > RANK_TOLERANCE * s[0]).sum())
    b[used] = shortest_solution(scale[:, None] * vt[:rank].T, (u[:, :rank].T @ c) / s[:rank])
    return b


def solve_ridge(a: np.ndarray, c: np.ndarray, penalty: float) -> np.ndarray:
    """argmin |c - a b|^2 + penalty |b|^2, by QR of the stacked system."""
    p = a.shape[1]
    q, r = np.linalg.qr(np.vstack([a, np.sqrt(penalty) * np.eye(p)]))
    return np.linalg.solve(r, q.T @ np.concatenate([c, np.zeros(p)]))


def solve_elastic_net(a: np.ndarray, c: np.ndarray, n: float, l1: float, l2: float, rest: float = 0.0) -> np.ndarray:
    """argmin (|c - a b|^2 + rest) / 2n + l1 |b|_1 + l2 |b|^2, up to a duality gap of GAP.

    An active-set method: Newton steps on the non-zero coefficients end where
    one of them reaches zero, which leaves the set; when a step is whole, the
    feature that promises the largest gain enters.  Columns have unit length
    inside, and residuals are always taken from ``a`` itself.
    """
    p = a.shape[1]
    a, c = np.vstack([a, np.sqrt(2 * n * l2) * np.eye(p)]), np.concatenate([c, np.zeros(p)])
    size = np.linalg.norm(a, axis=0) / np.sqrt(n)
    used = np.flatnonzero(size > 0)
    size = size[used]
    factor = np.linalg.qr(np.column_stack([a[:, used] / size, c]) / np.sqrt(n), mode="r")
    a, c, weight = factor[:, :-1], factor[:, -1], l1 / size
    # Slopes are known up to this much, which can exceed the weight of a very large feature.
    noise = 1e-13 * np.linalg.norm(c)
    u, sign = np.zeros(len(used)), np.zeros(len(used))
    lowest, stalled = np.inf, 0
    while True:
        left = c - a @ u
        slope = a.T @ left
        objective = (left @ left + rest / n) / 2 + weight @ np.abs(u)
        shrink = 1 / max(1.0, np.max(np.abs(slope) / (weight + noise), initial=0.0))
        dual = (c @ c + rest / n - np.sum((c - shrink * left) ** 2)) / 2 - noise * np.abs(u).sum()
        if objective - dual <= GAP * objective:
            break
        stalled = 0 if objective < lowest * (1 - 1e-12) else stalled + 1
        lowest = min(lowest, objective)
        if stalled > len(used) + 20:
            raise ArithmeticError(f"the fit stalls at a relative duality gap of {(objective - dual) / objective:.1e}")
        active = np.flatnonzero(sign)
        pull = slope[active] - weight[active] * sign[active]
        gain = np.where(sign == 0, np.abs(slope) - weight, 0.0)
        enter = int(np.argmax(gain))
        if gain[enter] > max(noise, 100 * np.max(np.abs(pull), initial=0.0)) or (gain[enter] > 0 and not len(active)):
            sign[enter] = np.sign(slope[enter])
            active = np.flatnonzero(sign)
            pull = slope[active] - weight[active] * sign[active]
        r = np.linalg.qr(np.vstack([a[:, active], 1e-9 * np.eye(len(active))]), mode="r")
        step = np.linalg.solve(r, np.linalg.solve(r.T, pull))
        with np.errstate(divide="ignore", invalid="ignore"):
            reach = np.where(step * sign[active] < 0, -u[active] / step, np.inf)
        share = min(1.0, np.min(reach, initial=np.inf))
        u[active] += share * step
        gone = active[reach <= share]
        u[gone] = sign[gone] = 0.0
    b = np.zeros(p)
    b[used] = u / size
    return b


SOLVERS = {
    "linear_regression": lambda a, c, n, rest: sharing_slopes(solve_min_norm, a, c),
    "ridge_regression": lambda a, c, n, rest: sharing_slopes(solve_ridge, a, c, 1.0),
    "lasso_regression": lambda a, c, n, rest: solve_elastic_net(a, c, n, 0.1, 0.0, rest),
    "elastic_net_regression": lambda a, c, n, rest: solve_elastic_net(a, c, n, 0.05, 0.025, rest),
}


def fit_factor(rows: np.ndarray, model: str) -> tuple[float, np.ndarray]:
    """(intercept, slopes) of ``model`` for rows or factors [1, x, y].

    Below its first row, the triangular factor is that of the centred columns.
    """
    p = rows.shape[1] - 2
    r = np.linalg.qr(np.vstack([rows, np.zeros((max(0, p + 2 - len(rows)), p + 2))]), mode="r")
    b = SOLVERS[model](r[1 : p + 1, 1 : p + 1], r[1 : p + 1, p + 1], r[0, 0] ** 2, r[p + 1, p + 1] ** 2)
    return float((r[0, p + 1] - r[0, 1 : p + 1] @ b) / r[0, 0]), b


def label_groups(known: np.ndarray, held: Collection[tuple[int, ...]] = ()) -> list[tuple[tuple[int, ...], np.ndarray]]:
    """(labels, rows): the rows of ``known`` by the labels that they have, so that these share a factor.

    With many different sets of labels, beside those in ``held``, each label gets a group of its own.
    """
    sets, of = np.unique(known, axis=0, return_inverse=True)
    found = [(tuple(np.flatnonzero(has).tolist()), np.flatnonzero(of.ravel() == i)) for i, has in enumerate(sets)]
    if len({labels for labels, _ in found} | set(held)) > 2 * known.shape[1]:
        found = [((i,), np.flatnonzero(has)) for i, has in enumerate(known.T)]
    return [(labels, rows) for labels, rows in found if labels and len(rows)]


def year_factors(lp: DataFrame, specs: list[tuple[str, int]], p: int) -> DataFrame:
    """(target, horizon, year, factor): the merged factor of each year's labelled rows.

    The rows of a year spread over YEAR_PARTS tasks by area.  Rows with the same
    labels are reduced once for all of them, as [1, x, y1, y2, ...].  A task
    holds the factors of one part at a time, whatever the number of rows.
    """
    from panelcast.session import ship_package

    ship_package(lp.sparkSession)
    labels = [f"_l{i}" for i in range(len(specs))]
    columns = ["target", "horizon", "year", "factor"]
    schema = "target string, horizon int, year int, factor binary"

    def reduce_part(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = {}, None

        def flush():
            arrays = [pa.array([current[0]] * len(held), pa.int32()), pa.array([",".join(map(str, k)) for k in held], pa.string())]
            return pa.RecordBatch.from_arrays([*arrays, pa.array([f.tobytes() for f in held.values()], pa.binary())], ["year", "labels", "factor"])

        for batch in batches:
            parts = np.stack([batch.column(c).to_numpy() for c in ("year", "part")], axis=1)
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, p)
            y = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype("float64") for c in labels], axis=1)
            cuts = (np.flatnonzero((parts[1:] != parts[:-1]).any(axis=1)) + 1).tolist()
            for begin, end in zip([0, *cuts], [*cuts, len(parts)]):
                if begin == end:
                    continue
                if (part := tuple(parts[begin].tolist())) != current:
                    if held:
                        yield flush()
                    held, current = {}, part
                for has, rows in label_groups(~np.isnan(y[begin:end]), held):
                    rows = rows + begin
                    new = np.column_stack([np.ones(len(rows)), x[rows], y[np.ix_(rows, has)]])
                    held[has] = triangle(np.vstack([held[has], new]) if has in held else new)
        if held:
            yield flush()

    def part_labels(pdf: pd.DataFrame) -> pd.DataFrame:
        has = [int(i) for i in pdf["labels"].iloc[0].split(",")]
        merged = triangle(np.vstack([np.frombuffer(f).reshape(-1, p + 1 + len(has)) for f in pdf["factor"]]))
        single = [triangle(merged[:, [*range(p + 1), p + 1 + j]]) for j in range(len(has))]
        return pd.DataFrame([(*specs[i], pdf["year"].iloc[0], f.tobytes()) for i, f in zip(has, single)], columns=columns)

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        merged = triangle(np.vstack([np.frombuffer(f).reshape(-1, p + 2) for f in pdf["factor"]]))
        return pdf.iloc[:1].assign(factor=[merged.tobytes()])

    part = F.pmod(F.xxhash64("iso3"), F.lit(YEAR_PARTS)).cast("int").alias("part")
    parts = lp.where(F.col("year").isNotNull()).select("year", part, "x", *labels).repartition("year", "part").sortWithinPartitions("year", "part")
    shared = parts.mapInArrow(reduce_part, "year int, labels string, factor binary")
    return shared.groupBy("year", "labels").applyInPandas(part_labels, schema).groupBy("target", "horizon", "year").applyInPandas(merge, schema)


def exact_fold_coefficients(lp: DataFrame, specs: list[tuple[str, int]], p: int, folds: DataFrame,
                            models: Sequence[str], groups: int | None = None, factors: DataFrame | None = None) -> dict[str, DataFrame]:
    """A table of coefficients per model, one row per fold, from one pass over the rows.

    A fit holds one factor per training year.  With ``groups`` the folds carry
    a ``group`` column, and years with year % groups == group are left out.
    Stored ``factors`` of all years save the pass.
    """
    key = ["target", "horizon", "fold", *(["group"] if groups else [])]
    # Bounded by targets x horizons x folds.
    f = F.broadcast(folds.select(*key, "train_end_year"))
    if factors is None:
        last = F.broadcast(folds.agg(F.max("train_end_year").alias("last_year")))
        rows = lp.join(last, F.col("year") <= F.col("last_year")).drop("last_year")
        factors = year_factors(rows, specs, p).checkpoint(eager=True)
    chosen = factors.join(f, ["target", "horizon"]).where("year <= train_end_year")
    if groups:
        chosen = chosen.where(F.pmod("year", F.lit(groups)) != F.col("group"))
    chosen = chosen.select(*key, "factor")
    names = list(models)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        stacked = np.vstack([np.frombuffer(x).reshape(-1, p + 2) for x in pdf["factor"]])
        fits = [(*pdf[key].iloc[0], m, *fit_factor(stacked, m)) for m in names]
        return pd.DataFrame(fits, columns=[*key, "model", "intercept", "coef"])

    types = ", ".join(f"{c} {t}" for c, t in chosen.select(*key).dtypes)
    fitted = chosen.groupBy(*key).applyInPandas(solve, f"{types}, model string, intercept double, coef array<double>")
    fitted = fitted.checkpoint(eager=True)
    return {m: fitted.where(F.col("model") == m).drop("model") for m in names}
