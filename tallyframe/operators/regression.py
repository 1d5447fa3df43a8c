"""Least-squares linear regression on numbers and categories, with an intercept and no
penalty, plus scoring, test metrics and coefficient ranking.

A category stands for one 0/1 indicator per level, but no indicator is ever written out: rows
are aggregated to one per combination of levels, with their number and means, and a level is a
position in that table. The level part is solved by an iterative method that only multiplies
by the indicators (LSQR, which from zero reaches the solution of least norm), so the cost grows
with the number of levels and combinations, not with their square. The few numeric columns are then
solved exactly on what the levels leave over.

A model is a table (column_name, level, coefficient): level is null for numeric columns and for
the row "(intercept)". It can be saved, and read again to score without a fit.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MODEL_SCHEMA = "column_name string, level string, coefficient double"
INTERCEPT = "(intercept)"
#: Gradient at which a solution counts as exact, relative to its first one or to the residual
#: times the norm of A, whose rounding it can't get below; and steps per unknown.
PRECISION = 1e-12
STEPS = 1


def least_norm_solution(times: Callable[[np.ndarray], np.ndarray], transposed: Callable[[np.ndarray], np.ndarray],
                        rhs: np.ndarray) -> np.ndarray:
    """The x of least norm among those with least |A x - rhs|, given products with A and A transposed."""
    def unit(x: np.ndarray) -> tuple[np.ndarray, float]:
        size = float(np.linalg.norm(x))
        return (x / size if size else x), size

    u, residual = unit(rhs)
    v, alpha = unit(transposed(u))
    x, step, diagonal = np.zeros(len(v)), v, alpha
    first = gradient = alpha * residual
    norm = alpha
    for _ in range(int(STEPS * len(v)) + 100):
        if gradient <= PRECISION * max(first, norm * abs(residual)):
            break
        u, beta = unit(times(v) - alpha * u)
        v, alpha = unit(transposed(u) - beta * v)
        norm = max(norm, alpha, beta)
        length = float(np.hypot(diagonal, beta))
        cosine, sine = diagonal / length, beta / length
        x = x + cosine * residual / length * step
        step = v - sine * alpha / length * step
        diagonal, residual = -cosine * alpha, sine * residual
        gradient = alpha * abs(cosine * residual)
    return x


def _level_solver(places: np.ndarray, size: int, rows: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Least-norm fits of level coefficients to a value per combination. ``places`` has the
    position of each combination's level per column, or ``size`` for none; ``rows`` its rows."""
    root = np.sqrt(rows)

    def spread(values: np.ndarray) -> np.ndarray:
        return sum(np.bincount(p, values, size + 1)[:size] for p in places) if size else np.zeros(0)

    share = spread(rows) / rows.sum()

    def times(x: np.ndarray) -> np.ndarray:
        return root * (np.append(x, 0.0)[places].sum(axis=0) - share @ x)

    def transposed(u: np.ndarray) -> np.ndarray:
        return spread(root * u) - share * (root @ u)

    return lambda values: least_norm_solution(times, transposed, root * values)


def fit_linear(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str], target: str) -> DataFrame:
    """Fit target = intercept + features by least squares, with coefficients of least norm.

    Returns the model's table. Numeric columns without values are left out, then rows
    with a missing number or target; a missing category sets no indicator. One row per
    combination of levels reaches memory.
    """
    filled = train.agg(*[F.count(c).alias(c) for c in numeric]).first() if numeric else {}
    numeric = [c for c in numeric if filled[c]]
    values = [*numeric, target]
    rows = train.select(*[F.col(c).cast("double").alias(f"x{k}") for k, c in enumerate(values)],
                        *[F.col(c).cast("string").alias(f"c{k}") for k, c in enumerate(categorical)]).dropna(subset=[f"x{k}" for k in range(len(values))])
    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
    whole = rows.agg(F.count("*"), *[F.avg(f"x{k}") for k in range(len(values))], *[F.covar_pop(f"x{i}", f"x{j}") for i, j in pairs]).first()
    if not whole[0]:
        raise ValueError("no training rows")
    means, cross = np.array(whole[1:len(values) + 1]), np.zeros((len(values), len(values)))
    for (i, j), covariance in zip(pairs, whole[len(values) + 1:], strict=True):
        cross[i, j] = cross[j, i] = covariance * whole[0]
    combined = rows.groupBy(*[f"c{k}" for k in range(len(categorical))]).agg(F.count("*").alias("n"), *[F.avg(f"x{k}").alias(f"x{k}") for k in range(len(values))]).toPandas()
    levels, places = [], np.zeros((len(categorical), len(combined)), np.int64)
    for k, column in enumerate(categorical):
        codes, known = combined[f"c{k}"].factorize(sort=True)
        places[k] = np.where(codes < 0, -1, codes + len(levels))
        levels += [(column, level) for level in known]
    places[places < 0] = len(levels)
    count = combined["n"].to_numpy(np.float64)
    own = combined[[f"x{k}" for k in range(len(values))]].to_numpy(np.float64) - means
    solve = _level_solver(places, len(levels), count)
    # What the levels explain of each number and of the target, and what they leave.
    fits = np.array([solve(column) for column in own.T]).T.reshape(len(levels), len(values))
    met = np.array([np.bincount(places.ravel(), np.tile(count * column, len(categorical)), len(levels) + 1)[:len(levels)] for column in own.T]).T \
        if levels else np.zeros((0, len(values)))
    left = cross - met.T @ fits
    x, y = slice(0, len(numeric)), len(numeric)
    scale = np.sqrt(np.where(np.diag(cross)[x] > 0, np.diag(cross)[x], 1.0))
    size, vectors = np.linalg.eigh((left[x, x] + left[x, x].T) / 2 / np.outer(scale, scale))
    known = size > 1e-10
    slopes = (vectors[:, known] / size[known]) @ (vectors[:, known].T @ (left[x, y] / scale)) / scale
    # Along the free directions, the least norm of numeric and level coefficients together.
    free = vectors[:, ~known] / scale[:, None]
    both = lambda part: np.concatenate([part, -fits[:, x] @ part])
    at = both(slopes) + np.concatenate([np.zeros(len(numeric)), fits[:, y]])
    slopes = slopes - free @ (np.linalg.lstsq(both(free), at, rcond=None)[0] if free.size else np.zeros(0))
    by_level = fits[:, y] - fits[:, x] @ slopes
    share = np.bincount(places.ravel(), np.tile(count, len(categorical)), len(levels) + 1)[:len(levels)] / whole[0]
    intercept = means[y] - means[x] @ slopes - share @ by_level
    table = [(c, None, float(b)) for c, b in zip(numeric, slopes, strict=True)]
    table += [(c, level, float(b)) for (c, level), b in zip(levels, by_level, strict=True)]
    return train.sparkSession.createDataFrame([*table, (INTERCEPT, None, float(intercept))], MODEL_SCHEMA)


def with_levels(model: DataFrame, table: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """``model`` with a coefficient of 0 for every level of ``table`` that it was not fitted on."""
    known = [table.select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in categorical]
    for levels in known:
        new = levels.where("level is not null").distinct().join(model, ["column_name", "level"], "left_anti")
        model = model.unionByName(new.withColumn("coefficient", F.lit(0.0)))
    return model


def named_coefficients(model: DataFrame) -> DataFrame:
    """(feature, coefficient), an indicator named by its column, an underscore and its level."""
    return model.select(F.concat_ws("_", "column_name", "level").alias("feature"), "coefficient")


def with_prediction(df: DataFrame, model: DataFrame, name: str = "predicted") -> DataFrame:
    """``df`` with the model's value in column ``name``. Levels are looked up by joins; one that
    the model doesn't know counts 0. Other numbers than levels' reach the driver."""
    out, plain = df, model.where("level is null").collect()
    value = F.lit(next(r["coefficient"] for r in plain if r["column_name"] == INTERCEPT))
    for row in plain:
        if row["column_name"] != INTERCEPT:
            value = value + F.col(row["column_name"]).cast("double") * F.lit(row["coefficient"])
    for k, row in enumerate(model.where("level is not null").select("column_name").distinct().orderBy("column_name").collect()):
        column = row["column_name"]
        own = model.where((F.col("column_name") == column) & F.col("level").isNotNull())
        out = out.join(own.select(F.col("level").alias(f"_level{k}"), F.col("coefficient").alias(f"_coefficient{k}")),
                       F.col(column) == F.col(f"_level{k}"), "left")
        value = value + F.coalesce(f"_coefficient{k}", F.lit(0.0))
    return out.withColumn(name, value).select(*df.columns, name)


def predict_linear(model: DataFrame, df: DataFrame, key: str, target: str) -> DataFrame:
    """(key, actual, predicted, line_lo, line_hi); the line bounds are the least and
    greatest actual over all rows, for an identity line."""
    actual = F.col(target).cast("double")
    bounds = df.agg(F.min(actual), F.max(actual)).first()
    return (with_prediction(df, model).select(key, actual.alias("actual"), "predicted")
            .withColumns({"line_lo": F.lit(bounds[0]).cast("double"), "line_hi": F.lit(bounds[1]).cast("double")}))


def regression_metrics(pred: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """test_rows, mse and r2 = 1 - SSE/SST (null when SST = 0)."""
    err = F.pow(F.col(actual) - F.col(predicted), 2)
    return pred.agg(F.count(F.lit(1)).alias("test_rows"), F.avg(err).alias("mse"),
                    F.sum(err).alias("_sse"), F.var_pop(F.col(actual)).alias("_vp")).select(
        "test_rows", "mse",
        F.when(F.col("_vp") > 0, 1 - F.col("_sse") / (F.col("_vp") * F.col("test_rows"))).alias("r2"))


def feature_importance(coefs: DataFrame, k: int = 10) -> DataFrame:
    """The k features with the largest absolute coefficient (intercept excluded); ties
    by feature name. A distributed top-k."""
    ranked = (coefs.where(F.col("feature") != "(intercept)")
              .withColumn("abs_coefficient", F.abs("coefficient"))
              .orderBy(F.desc("abs_coefficient"), F.asc("feature")).limit(k))
    # The window runs over the k rows left after the limit.
    order = Window.orderBy(F.desc("abs_coefficient"), F.asc("feature"))
    return (ranked.withColumn("rank", F.row_number().over(order))
            .select(F.col("rank").cast("int"), "feature", "coefficient", "abs_coefficient"))
