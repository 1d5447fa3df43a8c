"""Cleaning operators: sentinels to null, duplicate rows, imputation, and the two
catalogue cleaning recipes.

Column statistics (means, modes) are computed in one distributed aggregation each and
only the resulting handful of numbers reaches the driver, where they become literals
in a single projection; no row-level data leaves the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyframe.functions import parsers as P

SENTINEL = "Not available"


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude]


def nullify_sentinels(df: DataFrame, values: Sequence[str] = (SENTINEL,),
                      cols: Sequence[str] | None = None) -> DataFrame:
    """Whole-cell matches of any of ``values`` become null in the text columns."""
    cols = list(cols) if cols is not None else string_columns(df)
    vals = list(values)
    return df.withColumns({c: F.when(~F.col(c).isin(vals) | F.col(c).isNull(), F.col(c)) for c in cols})


def drop_duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """One row per distinct content (every column but ``key``; nulls equal), keeping the
    smallest key. Partial aggregation collapses copies map-side before the shuffle."""
    content = [c for c in df.columns if c != key]
    return df.groupBy(*content).agg(F.min(key).alias(key)).select(*df.columns)


def column_means(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Mean of the non-null values of each column (None when a column has none)."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def impute_mean(df: DataFrame, cols: Sequence[str], means: Mapping[str, float | None] | None = None) -> DataFrame:
    """Fill nulls with the column mean (as doubles); an all-null column stays null."""
    means = dict(means) if means is not None else column_means(df, cols)
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(means[c]).cast("double"))
                           for c in cols})


def column_mode(df: DataFrame, col: str):
    """Most frequent non-null value; the smallest on a tie; None for an all-null column.
    Counts per value are a distributed aggregation; the top-1 is a distributed
    take-ordered, so no task holds every distinct value."""
    top = (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
           .orderBy(F.desc("_n"), F.asc(col)).limit(1).collect())
    return top[0][col] if top else None


def impute_mode(df: DataFrame, cols: Sequence[str], modes: Mapping[str, object] | None = None) -> DataFrame:
    """Fill nulls with the column's most frequent value."""
    modes = dict(modes) if modes is not None else {c: column_mode(df, c) for c in cols}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(modes[c]).cast(df.schema[c].dataType))
                           for c in cols})


def single_spaced(col: str) -> Column:
    """Text without white space at its ends and with one space for each run inside; null if blank."""
    return F.nullif(F.trim(F.regexp_replace(col, r"(?U)\s+", " ")), F.lit(""))


def common_spelling(df: DataFrame, col: str) -> DataFrame:
    """``df`` with the values of ``col`` that differ only in case written alike: as most rows
    have them, the first in code point order on a tie. Only other spellings are joined on."""
    counted = df.where(F.col(col).isNotNull()).groupBy(F.lower(col).alias("_folded"), F.col(col).alias("_old")).count()
    best = counted.groupBy("_folded").agg(F.min(F.struct(-F.col("count"), "_old")).getField("_old").alias("_new"))
    changed = counted.join(best, "_folded").where("_old <> _new").select("_old", "_new")
    return (df.join(changed, F.col(col) == F.col("_old"), "left")
            .withColumn(col, F.coalesce("_new", col)).drop("_old", "_new"))


# Recipe A: new numeric columns built from the raw catalogue columns.
RECIPE_A_COLUMNS: dict[str, tuple[str, Callable[[Column | str], Column]]] = {
    "Weight": ("mobile_weight", P.weight_a),
    "RAM_GB": ("ram", P.ram_gb),
    "Screen_Size_Inches": ("screen_size", P.screen_a),
    "Battery_mAh": ("battery_capacity", P.battery_a),
}
# Recipe B: catalogue columns parsed in place.
RECIPE_B_COLUMNS: dict[str, Callable[[Column | str], Column]] = {
    "mobile_weight": P.weight_b,
    "ram": P.ram_gb,
    "front_camera": lambda c: P.first_number(c).cast("double"),
    "back_camera": lambda c: P.first_number(c).cast("double"),
    "battery_capacity": P.battery_b,
    "screen_size": P.screen_b,
}
PRICE_PREFIX = "launched_price_"
ABBREVIATED_COUNTRIES = {"usa": "USA", "us": "US", "uae": "UAE", "uk": "UK", "eu": "EU"}
TEXT_COLUMNS = ["company_name", "model_name", "processor"]


def price_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith(PRICE_PREFIX)]


def price_country(col: str) -> str:
    """launched_price_usa gives USA; names that are no abbreviation are capitalised (Pakistan)."""
    suffix = col[len(PRICE_PREFIX):]
    return ABBREVIATED_COUNTRIES.get(suffix, suffix.capitalize())


def recipe_a_features(df: DataFrame) -> DataFrame:
    """Add the recipe A numeric columns (raw columns stay as they are)."""
    new = {name: fn(src) for name, (src, fn) in RECIPE_A_COLUMNS.items() if src in df.columns}
    new.update({f"{price_country(c)}_Price": P.price_a(c) for c in price_columns(df)})
    return df.withColumns(new)


def recipe_a_numeric(df: DataFrame) -> list[str]:
    return [n for n, (src, _) in RECIPE_A_COLUMNS.items() if src in df.columns] + \
        [f"{price_country(c)}_Price" for c in price_columns(df)]


def clean_catalog_a(df: DataFrame, key: str = "row_id") -> DataFrame:
    """Recipe A: sentinel to null, drop repeated rows, parse into new columns, then fill
    the new columns' gaps with their means over the kept rows."""
    kept = drop_duplicate_rows(nullify_sentinels(df, [SENTINEL]), key)
    parsed = recipe_a_features(kept)
    return impute_mean(parsed, recipe_a_numeric(kept))


def recipe_b_parse(df: DataFrame) -> DataFrame:
    """Parse the recipe B columns in place, as doubles."""
    parsed = {c: fn(c) for c, fn in RECIPE_B_COLUMNS.items() if c in df.columns}
    parsed.update({c: P.price_b(c) for c in price_columns(df)})
    return df.withColumns(parsed)


def recipe_b_numeric(df: DataFrame) -> list[str]:
    cols = [c for c in RECIPE_B_COLUMNS if c in df.columns] + price_columns(df)
    return cols + (["launched_year"] if "launched_year" in df.columns else [])


def catalog_b_statistics(df: DataFrame) -> tuple[dict[str, float | None], dict[str, str | None]]:
    """The means and modes with which recipe B fills gaps, by column, over all rows."""
    text = [c for c in TEXT_COLUMNS if c in df.columns]
    return column_means(recipe_b_parse(df), recipe_b_numeric(df)), {c: column_mode(df, c) for c in text}


def fill_catalog_b(df: DataFrame, means: Mapping[str, float | None] | None = None,
                   modes: Mapping[str, str | None] | None = None) -> DataFrame:
    """Recipe B without its last step: parse in place, then fill numeric gaps with means
    and text gaps with modes, those of ``df`` unless given. Every row stays."""
    if means is None or modes is None:
        means, modes = catalog_b_statistics(df)
    return impute_mode(impute_mean(recipe_b_parse(df), list(means), means), list(modes), modes)


def clean_catalog_b(df: DataFrame, key: str = "row_id", means: Mapping[str, float | None] | None = None,
                    modes: Mapping[str, str | None] | None = None) -> DataFrame:
    """Recipe B: parse in place, fill numeric gaps with means and text gaps with modes
    (statistics over all rows, copies included), then drop repeated rows."""
    return drop_duplicate_rows(fill_catalog_b(df, means, modes), key)
