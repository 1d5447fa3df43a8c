"""Table maintenance: typed creation, replacement, keyed appends and deletes, and
constraint checks.

Tables are Parquet folders. A change never rewrites its input in place: it writes a new
snapshot folder, so a failed job leaves the previous snapshot intact and readers never
see half a write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_table(spark: SparkSession, name: str, schema: StructType, location: str) -> None:
    """Create a typed Parquet table at ``location`` unless one of that name exists."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet LOCATION '{location}'")


def replace_table(df: DataFrame, name: str, location: str) -> None:
    """Replace both the contents and the schema of table ``name`` with ``df``."""
    df.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(name)


def sequential_ids(df: DataFrame, order_cols: Sequence[Column | str], start: int | Column,
                   id_col: str, partitions: int | None = None) -> DataFrame:
    """Number rows start + 1, start + 2, ... in ``order_cols`` order, with no gaps.

    A global row_number would pull every row into one task. Instead rows are
    range-partitioned on the order, numbered within each partition, and shifted by the
    number of rows in all earlier partitions. The partitioned rows are checkpointed
    first so the counts and the numbering see exactly the same partitions even if a task
    is retried. ``order_cols`` must order the rows totally.
    """
    spark = df.sparkSession
    from tallyframe.session import checkpoint_dir

    checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    placed = (df.repartitionByRange(n_parts, *order)
              .sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    # monotonically_increasing_id puts the partition index in the upper 31 bits and the
    # row's position within the partition in the lower 33.
    placed = (placed.withColumn("_part", F.shiftright(F.col("_mid"), 33))
              .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))))
    # One row per partition: this is bounded by the partition count, not the data.
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (placed.join(F.broadcast(offsets), "_part", "left")
            .withColumn(id_col, (start_col + F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + 1)
                        .cast("bigint"))
            .drop("_mid", "_part", "_pos", "_offset"))


def delete_by_key(table: DataFrame, keys: DataFrame, key_col: str) -> DataFrame:
    """Rows of ``table`` whose key is not among ``keys``; unknown keys do nothing.
    Keys are de-duplicated first so repeated requests add no shuffle volume."""
    return table.join(keys.select(key_col).where(F.col(key_col).isNotNull()).distinct(),
                      key_col, "left_anti")


def constraint_report(df: DataFrame, table_name: str, primary_key: str | None = None,
                      not_null: Sequence[str] = (), max_length: dict[str, int] | None = None,
                      foreign_keys: dict[str, tuple[DataFrame, str]] | None = None) -> DataFrame:
    """Count violations of declared rules, one row per (rule, column).

    primary_key: rows beyond the first for every repeated non-null key value;
    not_null: null cells; max_length: strings longer than the limit in code points;
    foreign_key: rows whose non-null key matches no parent key (null is not a violation).
    Columns: table_name, rule, column_name, violations, rows.
    """
    max_length = max_length or {}
    foreign_keys = foreign_keys or {}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in not_null:
        aggs.append(F.count_if(F.col(c).isNull()).cast("bigint").alias(f"nn__{c}"))
    for c, limit in max_length.items():
        aggs.append(F.count_if(F.char_length(F.col(c)) > limit).cast("bigint").alias(f"ml__{c}"))
    if primary_key is not None:
        repeats = (df.where(F.col(primary_key).isNotNull()).groupBy(primary_key)
                   .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                   .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint")))
        aggs.append(repeats.scalar().alias(f"pk__{primary_key}"))
    for c, (parent, parent_key) in foreign_keys.items():
        per_key = (df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n")))
        orphans = (per_key.join(parent.select(F.col(parent_key).alias(c)).distinct(), c, "left_anti")
                   .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint")))
        aggs.append(orphans.scalar().alias(f"fk__{c}"))
    stats = df.agg(*aggs)
    rule_names = {"pk": "primary_key", "nn": "not_null", "ml": "max_length", "fk": "foreign_key"}
    entries = []
    if primary_key is not None:
        entries.append(("pk", primary_key))
    entries += [("nn", c) for c in not_null]
    entries += [("ml", c) for c in max_length]
    entries += [("fk", c) for c in foreign_keys]
    rows = [F.struct(F.lit(rule_names[r]).alias("rule"), F.lit(c).alias("column_name"),
                     F.col(f"`{r}__{c}`").alias("violations")) for r, c in entries]
    return (stats.select(F.col("rows"), F.explode(F.array(*rows)).alias("_r"))
            .select(F.lit(table_name).alias("table_name"), "_r.rule", "_r.column_name",
                    F.col("_r.violations").cast("bigint").alias("violations"),
                    F.col("rows").cast("bigint").alias("rows")))


def enforce_rules(table: DataFrame, key: str, required: Sequence[str],
                  parent: tuple[str, DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into the rows that satisfy its declared rules and the rest.

    ``key`` must be present and unique, ``required`` columns are never null, and
    ``parent`` names a column that is null or a key of the given one-column table. Of the
    rows that share a key and break nothing else one is kept. Rejected rows carry
    ``broken_rules``, a list of text. Copies are combined before any shuffle on the key.
    """
    cols = table.columns
    rows = table.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    tests = [F.when(F.col(c).isNull(), F.lit(f"{c} is null")) for c in dict.fromkeys([key, *required])]
    if parent:
        column, keys = parent
        known = keys.toDF("_parent").distinct()
        rows = rows.join(known, F.col(column) == F.col("_parent"), "left")
        tests.append(F.when(F.col(column).isNotNull() & F.col("_parent").isNull(), F.lit(f"{column} has no parent")))
    rows = rows.withColumn("broken_rules", F.array_compact(F.array(*tests)))
    sound = rows.where(F.size("broken_rules") == 0)
    kept = sound.groupBy(key).agg(F.min(F.struct(*cols)).alias("_kept")).select("_kept")
    extra = (sound.withColumn("_row", F.struct(*cols))
             .join(kept.withColumn("_key", F.col("_kept")[key]), F.col(key) == F.col("_key"))
             .withColumn("_copies", F.col("_copies") - F.col("_row").eqNullSafe(F.col("_kept")).cast("int"))
             .withColumn("broken_rules", F.array(F.lit(f"{key} is repeated"))))
    rejected = (rows.where(F.size("broken_rules") > 0).select(*cols, "broken_rules", "_copies")
                .unionByName(extra.select(*cols, "broken_rules", "_copies")).where("_copies > 0")
                .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))))
    return kept.select("_kept.*"), rejected.select(*cols, "broken_rules")
