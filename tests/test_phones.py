import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import odd_dir, sf_dir
from oracle import assert_same
from tallyframe.functions import parsers as P
from tallyframe.operators import cleaning as C
from tallyframe.operators import features as FT
from tallyframe.operators import profiling as PR
from tallyframe.operators import regression as R
from tallyframe.plans import phones, phones_sql

NAMES = ["sentinels_to_null", "weight_grams", "ram_gb", "screen_inches", "battery_mah", "prices_numeric",
         "camera_megapixels", "duplicate_rows_drop", "impute_mean", "impute_mode", "catalog_clean_a",
         "catalog_clean_b", "profile_schema", "null_counts", "duplicate_count", "describe_numeric",
         "correlation_matrix", "weight_histogram", "weight_density", "price_box_stats", "scatter_points",
         "min_max_scale", "one_hot", "train_test_split"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", [odd_dir(), sf_dir("0.01")], ids=["odd", "sf0.01"])
def test_matches_sql(spark, name, folder):
    df = getattr(phones, f"phone_{name}")(spark, folder)
    assert_same(df, folder, getattr(phones_sql, f"PHONE_{name.upper()}_SQL"), digits=5)


PARSE_CASES = [
    (P.weight_a, "174g", 174.0), (P.weight_b, "174g", 174.0), (P.weight_a, "174.5g", 174.0),
    (P.weight_b, "174.5g", 174.5), (P.weight_b, "174 g", 174.0), (P.ram_gb, "6GB", 6.0), (P.ram_gb, "12 GB", 12.0),
    (P.ram_gb, "8GB / 12GB", None), (P.screen_a, "6.1 inches", 6.1), (P.screen_b, "6.1 inches", 6.1),
    (P.screen_a, '6.1"', 6.1), (P.screen_b, '6.1"', None), (P.screen_a, "6.7 inches (main)", None),
    (P.screen_b, "6.7 inches (main)", None), (P.battery_a, "5000mAh", 5000.0), (P.battery_b, "5000mAh", 5000.0),
    (P.battery_a, "3,600mAh", None), (P.battery_b, "3,600mAh", 3600.0), (P.battery_b, "4,500 mAh", 4500.0),
    (P.price_a, "USD 1,099.99", 1099.99), (P.price_b, "USD 1,099.99", 1099.99), (P.price_a, "$799", None),
    (P.price_b, "$799", 799.0), (P.price_a, "Rs. 500", None), (P.price_b, "Rs. 500", 0.5),
    (P.price_a, "Not available", None), (P.price_b, "Not available", None), (P.weight_b, None, None),
    (P.to_number, " +5. ", 5.0), (P.to_number, ".5", 0.5), (P.to_number, "1.2.3", None), (P.to_number, "12d", None),
    (P.to_number, "0x1p3", None), (P.to_number, " 7 ", 7.0),
]


def test_parsers_on_worked_cases(spark):
    df = spark.createDataFrame([(i, c[1]) for i, c in enumerate(PARSE_CASES)], "i int, s string")
    got = dict(df.select("i", *[fn("s").alias(f"c{i}") for i, (fn, _, _) in enumerate(PARSE_CASES)])
               .collect()[0].asDict().items())
    rows = {r["i"]: r for r in df.select("i", *[fn("s").alias(f"c{i}") for i, (fn, _, _) in enumerate(PARSE_CASES)])
            .collect()}
    for i, (fn, text, want) in enumerate(PARSE_CASES):
        value = rows[i][f"c{i}"]
        assert (value is None and want is None) or (value is not None and want is not None
                                                     and math.isclose(value, want)), (fn.__name__, text, value)
    assert got


def test_first_number(spark):
    df = spark.createDataFrame([("50MP + 12MP",), ("10.8MP",), ("16MP / 4K",), ("",), (None,), ("none",)], "s string")
    assert [r[0] for r in df.select(P.first_number("s")).collect()] == [50, 10, 16, None, None, None]


def _tiny(spark):
    # Hand-made catalogue rows: copies, a tie for the mode, an all-null and a constant column.
    return spark.createDataFrame(
        [(1, "A", 1.0, None, 5.0), (2, "B", 3.0, None, 5.0), (3, "A", 1.0, None, 5.0), (4, None, None, None, 5.0),
         (5, "B", 2.0, None, 5.0)], "row_id bigint, t string, x double, empty double, const double")


def test_imputation_and_dedup(spark):
    df = _tiny(spark)
    filled = {r.row_id: r for r in C.impute_mean(df, ["x", "empty", "const"]).collect()}
    assert filled[4].x == pytest.approx(7 / 4) and filled[4].empty is None and filled[4].const == 5.0
    modes = {r.row_id: r.t for r in C.impute_mode(df, ["t"]).collect()}
    assert modes[4] == "A"
    once = C.drop_duplicate_rows(df, "row_id")
    assert sorted(r.row_id for r in once.collect()) == [1, 2, 4, 5]
    assert sorted(r.row_id for r in C.drop_duplicate_rows(once, "row_id").collect()) == [1, 2, 4, 5]


def test_histogram_constant_and_edges(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "w double")
    bins = PR.histogram(df, "w").orderBy("bin").collect()
    assert len(bins) == 20 and sum(b["count"] for b in bins) == 2
    assert bins[0]["lower"] == pytest.approx(2.5) and bins[-1]["upper"] == pytest.approx(3.5)
    vals = [float(v) for v in range(0, 21)]
    bins = PR.histogram(spark.createDataFrame([(v,) for v in vals], "w double"), "w").orderBy("bin").collect()
    counts, _ = np.histogram(vals, bins=20)
    assert [b["count"] for b in bins] == counts.tolist()


def test_density_matches_numpy(spark):
    rng = np.random.default_rng(1)
    xs = rng.normal(180, 20, 300).round(1)
    out = PR.density_curve(spark.createDataFrame([(float(v),) for v in xs], "w double"), "w").orderBy("grid").collect()
    h = xs.std(ddof=1) * len(xs) ** -0.2
    grid = np.linspace(xs.min(), xs.max(), 200)
    dens = np.exp(-((grid[:, None] - xs[None, :]) ** 2) / (2 * h * h)).sum(axis=1) / (len(xs) * h * np.sqrt(2 * np.pi))
    assert np.allclose([r["density"] for r in out], dens, rtol=1e-9)


def test_split_is_exact_and_disjoint(spark):
    df = spark.range(1, 1001).withColumnRenamed("id", "row_id")
    split = FT.train_test_split(df.repartition(7), "row_id").collect()
    assert sum(r.split == "test" for r in split) == 200 and len({r.row_id for r in split}) == 1000
    again = FT.train_test_split(df.repartition(2), "row_id").collect()
    assert sorted(map(tuple, split)) == sorted(map(tuple, again))


def test_min_norm_fit_matches_numpy(spark):
    rng = np.random.default_rng(3)
    n = 400
    x1 = rng.normal(5000, 800, n)
    x2 = rng.normal(6, 0.5, n)
    cat = rng.choice(["p", "q", "r"], n)
    y = 0.1 * x1 + 30 * x2 + np.select([cat == "p", cat == "q"], [100.0, -50.0], 0.0) + rng.normal(0, 5, n)
    rows = [(int(i), float(a), float(b), str(c), float(t)) for i, (a, b, c, t) in enumerate(zip(x1, x2, cat, y))]
    df = spark.createDataFrame(rows, "id long, x1 double, x2 double, c string, y double").repartition(4)
    model = R.fit_linear(df, ["x1", "x2"], ["c"], "y")
    design = np.column_stack([x1, x2, cat == "p", cat == "q", cat == "r"]).astype(float)
    centred = design - design.mean(axis=0)
    b = np.linalg.pinv(centred) @ (y - y.mean())
    found = {r["feature"]: r["coefficient"] for r in R.named_coefficients(model).collect()}
    intercept = found.pop("(intercept)")
    assert np.allclose([found[f] for f in ("x1", "x2", "c_p", "c_q", "c_r")], b, rtol=1e-6, atol=1e-6)
    assert intercept == pytest.approx(y.mean() - design.mean(axis=0) @ b)
    pred = R.predict_linear(model, df, "id", "y").orderBy("id").collect()
    assert np.allclose([r.predicted for r in pred], intercept + design @ b)


def test_price_model_runs_end_to_end(spark):
    out = phones.phone_price_model(spark, odd_dir()).collect()[0]
    assert out["train_rows"] + out["test_rows"] == out["rows"]
    assert out["test_rows"] == math.ceil(0.2 * out["rows"])
    imp = phones.phone_feature_importance(spark, odd_dir()).collect()
    assert [r["rank"] for r in imp] == list(range(1, len(imp) + 1))
    assert all(imp[i]["abs_coefficient"] >= imp[i + 1]["abs_coefficient"] for i in range(len(imp) - 1))


def test_approx_quartiles_within_rank_error(spark):
    folder = sf_dir("0.01")
    df = phones.clean_a(spark, folder)
    approx = {r["column_name"]: r for r in phones.phone_describe_numeric_approx(spark, folder).collect()}
    for col in ["Weight", "USA_Price"]:
        vals = np.sort(np.array([r[0] for r in df.select(col).where(F.col(col).isNotNull()).collect()]))
        n = len(vals)
        for p, key in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            v = approx[col][key]
            assert (vals < v).sum() <= p * n + 0.01 * n and (vals <= v).sum() >= p * n - 0.01 * n
