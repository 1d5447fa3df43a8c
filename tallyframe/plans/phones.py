"""Phone catalogue jobs: the two cleaning recipes and their parsers, profiling, the
chart tables, feature preparation and the linear price model.

Recipe A nulls the sentinel, drops repeated rows, parses units into new numeric columns
and fills gaps with means over the kept rows. Recipe B parses the same columns in
place, fills numeric gaps with means and text gaps with modes over all rows, and then
drops repeated rows. The price model is fitted on recipe B's output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import parsers as P
from tallyframe.operators import cleaning as C
from tallyframe.operators import features as FT
from tallyframe.operators import profiling as PR
from tallyframe.operators import regression as R
from tallyframe.session import work_dir
from tallyframe.sources.catalog_files import read_catalog_files
from tallyframe.sources.tables import read_table

KEY = "row_id"
TARGET = "launched_price_usa"
# Categorical model inputs, expanded to indicators, and text that is no input.
MODEL_CATEGORICAL = ["company_name", "processor"]
FREE_TEXT = ["model_name"]
SCALED_COLUMNS = ["mobile_weight", "ram", "front_camera", "back_camera", "battery_capacity", "screen_size",
                  "launched_price_pakistan", "launched_price_india", "launched_price_china",
                  "launched_price_usa", "launched_price_dubai"]


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "phone_catalog")


def clean_a(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_catalog_a(catalog(spark, folder), KEY)


def clean_b(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_catalog_b(catalog(spark, folder), KEY)


def clean_a_numeric(df: DataFrame) -> list[str]:
    return C.recipe_a_numeric(df)


# --- cleaning steps -------------------------------------------------------------

def phone_sentinels_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-cell 'Not available' and empty text become null in every text column."""
    return C.nullify_sentinels(catalog(spark, folder), [C.SENTINEL, ""])


def phone_weight_grams(spark: SparkSession, folder: str) -> DataFrame:
    return catalog(spark, folder).select(KEY, P.weight_a("mobile_weight").alias("weight_a"),
                                         P.weight_b("mobile_weight").alias("weight_b"))


def phone_ram_gb(spark: SparkSession, folder: str) -> DataFrame:
    return catalog(spark, folder).select(KEY, P.ram_gb("ram").alias("ram_gb"))


def phone_screen_inches(spark: SparkSession, folder: str) -> DataFrame:
    return catalog(spark, folder).select(KEY, P.screen_a("screen_size").alias("screen_a"),
                                         P.screen_b("screen_size").alias("screen_b"))


def phone_battery_mah(spark: SparkSession, folder: str) -> DataFrame:
    return catalog(spark, folder).select(KEY, P.battery_a("battery_capacity").alias("battery_a"),
                                         P.battery_b("battery_capacity").alias("battery_b"))


def phone_prices_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """One row per catalogue row and price column, amounts in their own currency."""
    df = catalog(spark, folder)
    entries = [F.struct(F.lit(C.price_country(c)).alias("country"), P.price_a(c).alias("price_a"),
                        P.price_b(c).alias("price_b")) for c in C.price_columns(df)]
    return (df.select(KEY, F.explode(F.array(*entries)).alias("_e"))
            .select(KEY, "_e.country", "_e.price_a", "_e.price_b"))


def phone_camera_megapixels(spark: SparkSession, folder: str) -> DataFrame:
    return catalog(spark, folder).select(KEY, P.first_number("front_camera").alias("front_mp"),
                                         P.first_number("back_camera").alias("back_mp"))


def phone_duplicate_rows_drop(spark: SparkSession, folder: str) -> DataFrame:
    return C.drop_duplicate_rows(catalog(spark, folder), KEY)


def phone_impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Recipe B numeric columns and launched_year, gaps filled with means over all rows."""
    parsed = C.recipe_b_parse(catalog(spark, folder))
    cols = ["mobile_weight", "ram", "front_camera", "back_camera", "battery_capacity", "screen_size",
            *C.price_columns(parsed), "launched_year"]
    return C.impute_mean(parsed, cols).select(KEY, *cols)


def phone_impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    return C.impute_mode(catalog(spark, folder), C.TEXT_COLUMNS).select(KEY, *C.TEXT_COLUMNS)


def phone_catalog_clean_a(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Recipe A over the catalogue, written as a Parquet table and returned."""
    out_dir = out_dir or work_dir(spark, "phone_catalog_clean_a")
    clean_a(spark, folder).write.mode("overwrite").parquet(f"{out_dir}/clean")
    return spark.read.parquet(f"{out_dir}/clean")


def phone_catalog_clean_b(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Recipe B over the catalogue, written as a Parquet table and returned."""
    out_dir = out_dir or work_dir(spark, "phone_catalog_clean_b")
    clean_b(spark, folder).write.mode("overwrite").parquet(f"{out_dir}/clean")
    return spark.read.parquet(f"{out_dir}/clean")


# --- profiling ------------------------------------------------------------------

def phone_profile_schema(spark: SparkSession, folder: str) -> DataFrame:
    return PR.profile_schema(catalog(spark, folder))


def phone_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return PR.null_counts(catalog(spark, folder))


def phone_duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    return PR.duplicate_count(catalog(spark, folder), exclude=[KEY])


def phone_describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    df = clean_a(spark, folder)
    return PR.describe_numeric(df, clean_a_numeric(df), exact=True)


def phone_describe_numeric_approx(spark: SparkSession, folder: str) -> DataFrame:
    df = clean_a(spark, folder)
    return PR.describe_numeric(df, clean_a_numeric(df), exact=False)


def phone_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    df = clean_a(spark, folder)
    return PR.correlation_matrix(df, clean_a_numeric(df))


def phone_weight_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return PR.histogram(clean_a(spark, folder), "Weight", bins=20)


def phone_weight_density(spark: SparkSession, folder: str) -> DataFrame:
    return PR.density_curve(clean_a(spark, folder), "Weight", grid=200, bins=20)


def phone_price_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    out = PR.box_stats(clean_a(spark, folder), "USA_Price", by="company_name")
    return out.select(F.when(F.col("scope") == "all", "all").otherwise("company").alias("scope"),
                      F.col("grp").alias("company"), "n", "q1", "median", "q3", "iqr",
                      "lower_whisker", "upper_whisker", "outliers")


def phone_scatter_points(spark: SparkSession, folder: str) -> DataFrame:
    return PR.scatter_points(clean_a(spark, folder), KEY, "Weight", "USA_Price", hue="company_name")


# --- features and model -----------------------------------------------------------

def phone_min_max_scale(spark: SparkSession, folder: str) -> DataFrame:
    return FT.min_max_scale(clean_b(spark, folder), SCALED_COLUMNS, KEY)


def phone_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    return FT.one_hot_long(clean_b(spark, folder), MODEL_CATEGORICAL, KEY)


def phone_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return FT.train_test_split(clean_b(spark, folder), KEY, test_size=0.2, seed=42)


def model_columns(columns: list[str]) -> tuple[str, list[str]]:
    """The price model's target and its numeric features, chosen from the table's columns:
    every column but the key, the prices and text."""
    target = FT.choose_target(columns, TARGET, C.PRICE_PREFIX)
    others = {KEY, *FREE_TEXT, *MODEL_CATEGORICAL}
    return target, [c for c in columns if c not in others and not c.startswith(C.PRICE_PREFIX)]


def feature_roles(clean: DataFrame) -> DataFrame:
    """The role (target, feature, excluded) of every column of the encoded catalogue."""
    target, numeric = model_columns(clean.columns)
    fixed = [(c, "target" if c == target else "feature" if c in numeric else "excluded")
             for c in clean.columns if c != KEY and c not in MODEL_CATEGORICAL]
    indicators = (FT.encode_levels(clean, MODEL_CATEGORICAL).select(F.explode("indicators").alias("column_name")).distinct()
                  .withColumn("role", F.lit("feature")))
    return clean.sparkSession.createDataFrame(fixed, "column_name string, role string").unionByName(indicators)


def phone_feature_select(spark: SparkSession, folder: str) -> DataFrame:
    return feature_roles(clean_b(spark, folder))


class PriceModelRun:
    """Everything the price model job produces, built once per run: the cleaned table
    (materialised), its split, the fitted model and the test predictions. ``out_dir`` keeps the
    model with the means and modes that fill gaps, for :func:`estimate_prices`."""

    def __init__(self, spark: SparkSession, folder: str, out_dir: str | None = None):
        self.out_dir = out_dir or work_dir(spark, "phone_price_model")
        raw = catalog(spark, folder)
        means, modes = C.catalog_b_statistics(raw)
        filled = [(c, means.get(c), modes.get(c)) for c in [*means, *modes]]
        self.clean = self._kept("clean", C.clean_catalog_b(raw, KEY, means, modes))
        self._kept("gaps", spark.createDataFrame(filled, "column_name string, mean double, mode string").coalesce(1))
        self.split = self._kept("split", FT.train_test_split(self.clean, KEY, 0.2, 42))
        labelled = self.clean.join(self.split, KEY)
        self.target, numeric = model_columns(self.clean.columns)
        fitted = R.fit_linear(labelled.where(F.col("split") == "train"), numeric, MODEL_CATEGORICAL, self.target)
        self.model = self._kept("model", R.with_levels(fitted, self.clean, MODEL_CATEGORICAL).coalesce(1))
        self.coefficients = self._kept("coefficients", R.named_coefficients(self.model))
        self.predictions = R.predict_linear(self.model, labelled.where(F.col("split") == "test"), KEY, self.target)

    def _kept(self, name: str, table: DataFrame) -> DataFrame:
        table.write.mode("overwrite").parquet(f"{self.out_dir}/{name}")
        return table.sparkSession.read.parquet(f"{self.out_dir}/{name}")

    def write_features(self) -> None:
        self._kept("encoded", FT.encode_levels(self.clean, MODEL_CATEGORICAL))


def estimate_prices(records: DataFrame, model_dir: str | None) -> DataFrame:
    """``records``, raw catalogue columns, with company_name and model_name as they are, the price
    they list and the estimate of the model saved in ``model_dir``, null without one."""
    own = {"_company": F.col("company_name"), "_model": F.col("model_name"), "listed": P.price_b(TARGET)}
    named = records.withColumns(own)
    if model_dir is None:
        scored = named.withColumn("estimate", F.lit(None).cast("double"))
    else:
        read = records.sparkSession.read
        gaps = read.parquet(f"{model_dir}/gaps").collect()
        means = {r["column_name"]: r["mean"] for r in gaps if r["column_name"] not in C.TEXT_COLUMNS}
        modes = {r["column_name"]: r["mode"] for r in gaps if r["column_name"] in C.TEXT_COLUMNS}
        scored = R.with_prediction(C.fill_catalog_b(named, means, modes), read.parquet(f"{model_dir}/model"), "estimate")
    return scored.withColumns({"company_name": F.col("_company"), "model_name": F.col("_model")}).drop("_company", "_model")


def _fitted_model(spark: SparkSession, folder: str, out_dir: str) -> str | None:
    """The folder of a model fitted now, or None if no phone has a price to learn from."""
    if catalog(spark, folder).where(P.price_b(TARGET).isNotNull()).isEmpty():
        return None
    return PriceModelRun(spark, folder, out_dir).out_dir


def phone_price_fit_linear(spark: SparkSession, folder: str) -> DataFrame:
    return PriceModelRun(spark, folder).coefficients


def phone_price_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return PriceModelRun(spark, folder).predictions


def phone_regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return R.regression_metrics(PriceModelRun(spark, folder).predictions)


def phone_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    return R.feature_importance(PriceModelRun(spark, folder).coefficients, 10)


def phone_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Whole recipe B job: clean, encode, split, fit, and report test error."""
    run = PriceModelRun(spark, folder)
    run.write_features()
    metrics = R.regression_metrics(run.predictions).first()
    counts = run.split.groupBy().agg(F.count(F.lit(1)).alias("rows"),
                                     F.count_if(F.col("split") == "train").alias("train_rows"),
                                     F.count_if(F.col("split") == "test").alias("test_rows")).first()
    return spark.createDataFrame(
        [(counts["rows"], counts["train_rows"], counts["test_rows"], run.model.count() - 1,
          metrics["mse"], metrics["r2"])],
        "rows bigint, train_rows bigint, test_rows bigint, features int, mse double, r2 double")


def phone_missing_price_estimates(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """An estimated US price for every catalogue row without one, from the price model;
    null when no row has a price to learn from."""
    out_dir = out_dir or work_dir(spark, "phone_missing_price_estimates")
    scored = estimate_prices(catalog(spark, folder), _fitted_model(spark, folder, f"{out_dir}/model"))
    (scored.where("listed is null").select(KEY, "company_name", "model_name", "estimate")
     .write.mode("overwrite").parquet(f"{out_dir}/estimates"))
    return spark.read.parquet(f"{out_dir}/estimates")


def catalog_files_price_estimates(spark: SparkSession, folder: str, out_dir: str | None = None,
                                  model_dir: str | None = None) -> DataFrame:
    """An estimated US price for every record of the raw catalogue files, by the model saved in
    ``model_dir`` (a price model job's folder), or by one fitted first."""
    out_dir = out_dir or work_dir(spark, "catalog_files_price_estimates")
    model_dir = model_dir or _fitted_model(spark, folder, f"{out_dir}/model")
    records = read_catalog_files(spark, read_table(spark, folder, "catalog_files"))
    year = F.when(F.col("launched_year").rlike(r"\A[0-9]+\z"), F.col("launched_year").try_cast("bigint"))
    (estimate_prices(records.withColumn("launched_year", year), model_dir)
     .select("file_id", "line", "company_name", "model_name", "listed", "estimate").write.mode("overwrite").parquet(f"{out_dir}/estimates"))
    return spark.read.parquet(f"{out_dir}/estimates")


# --- the whole first-recipe job -----------------------------------------------------

def _with_row_keys(exported: DataFrame, stored: DataFrame) -> DataFrame:
    """The records of catalogue files numbered by file and line, after the rows of ``stored``.
    Ids of files and rows may be of any size."""
    lines = exported.groupBy(F.lit(0).alias("item"), F.col("file_id").alias("value")).agg(F.max("line").alias("n"))
    places = PR.ranked_values(lines).select(F.col("value").alias("file_id"), F.col("first").alias("_before"))
    last = stored.agg(F.max(KEY)).first()[0] or 0
    return exported.join(places, "file_id").withColumn(KEY, F.lit(last) + F.col("_before") + F.col("line")).drop("_before")


def phone_catalog_analysis_a(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Read the raw catalogue files into the catalogue table's rows, inspect, clean with
    recipe A, describe, and write every chart table. Returns the numeric summary of the
    cleaned catalogue."""
    out_dir = out_dir or work_dir(spark, "phone_catalog_analysis_a")
    raw = read_catalog_files(spark, read_table(spark, folder, "catalog_files"))
    raw.write.mode("overwrite").parquet(f"{out_dir}/raw")
    # The files carry no row key and their year is text: number the rows and type the year.
    # Recipe A drops what both sides have.
    stored = catalog(spark, folder)
    (_with_row_keys(spark.read.parquet(f"{out_dir}/raw"), stored)
     .withColumn("launched_year", F.col("launched_year").try_cast("bigint")).write.mode("overwrite").parquet(f"{out_dir}/numbered"))
    keyed = stored.unionByName(spark.read.parquet(f"{out_dir}/numbered").select(stored.columns))
    PR.first_rows(keyed, KEY).write.mode("overwrite").parquet(f"{out_dir}/first_rows")
    PR.profile_schema(keyed).write.mode("overwrite").parquet(f"{out_dir}/schema")
    PR.null_counts(keyed).write.mode("overwrite").parquet(f"{out_dir}/nulls")
    PR.duplicate_count(keyed, exclude=[KEY]).write.mode("overwrite").parquet(f"{out_dir}/duplicates")
    C.clean_catalog_a(keyed, KEY).write.mode("overwrite").parquet(f"{out_dir}/clean")
    clean = spark.read.parquet(f"{out_dir}/clean")
    numeric = clean_a_numeric(clean)
    summary = PR.describe_numeric(clean, numeric, exact=False)
    summary.write.mode("overwrite").parquet(f"{out_dir}/summary")
    PR.correlation_matrix(clean, numeric).write.mode("overwrite").parquet(f"{out_dir}/correlation")
    PR.histogram(clean, "Weight").write.mode("overwrite").parquet(f"{out_dir}/weight_histogram")
    PR.density_curve(clean, "Weight").write.mode("overwrite").parquet(f"{out_dir}/weight_density")
    PR.box_stats(clean, "USA_Price", by="company_name").write.mode("overwrite").parquet(f"{out_dir}/price_box")
    PR.scatter_points(clean, KEY, "Weight", "USA_Price", "company_name").write.mode("overwrite").parquet(
        f"{out_dir}/scatter")
    return spark.read.parquet(f"{out_dir}/summary")


# --- the second recipe's profile ------------------------------------------------------

def _chart(name: str, table: DataFrame, item: str, measures: list[str]) -> DataFrame:
    """A chart's table in long form: one row per item and measure."""
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    return (table.select(F.lit(name).alias("chart"), F.col(item).cast("string").alias("item"), F.explode(values).alias("v"))
            .select("chart", "item", "v.measure", "v.value"))


def phone_catalog_analysis_b(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Inspect the catalogue, clean it with recipe B, encode it, and write the table behind
    every chart. Returns all charts in long form: chart, item, measure, value."""
    out_dir = out_dir or work_dir(spark, "phone_catalog_analysis_b")

    def stored(name: str, table: DataFrame) -> DataFrame:
        table.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}")

    raw = catalog(spark, folder)
    stored("columns", PR.profile_schema(raw).withColumn("nulls", F.col("rows") - F.col("non_null")))
    clean = stored("clean", C.clean_catalog_b(raw, KEY))
    for name, table in (("raw", raw), ("clean", clean), ("encoded", FT.encode_levels(clean, MODEL_CATEGORICAL))):
        stored(f"first_rows_{name}", PR.first_rows(table, KEY))
    stored("scatter", clean.select(KEY, "battery_capacity", TARGET, "company_name"))

    numeric = C.recipe_b_numeric(clean)
    correlation = stored("correlation", PR.correlation_matrix(clean, numeric))
    charts = [
        _chart("summary", stored("summary", PR.describe_numeric(clean, numeric)), "column_name",
               ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]),
        correlation.select(F.lit("correlation").alias("chart"), F.col("col_x").alias("item"), F.col("col_y").alias("measure"),
                           F.col("corr").alias("value")),
        _chart("price_histogram", stored("price_histogram", PR.histogram(clean, TARGET)), "bin", ["lower", "upper", "count"]),
        _chart("price_density", stored("price_density", PR.density_curve(clean, TARGET)), "grid", ["x", "density", "count_scaled"]),
    ]
    for name, column in (("battery_by_company", "battery_capacity"), ("price_by_company", TARGET)):
        boxes = stored(name, PR.box_stats(clean, column, by="company_name").where("scope = 'company_name'"))
        charts.append(_chart(name, boxes, "grp", ["n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers"]))
    return reduce(DataFrame.unionByName, charts)
