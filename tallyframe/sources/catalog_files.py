"""Raw catalogue CSV exports stored as files: decoding and parsing into rows.

Each file (one row of ``(file_id, content)``) is decoded as UTF-8 when the whole file is
valid UTF-8 and as Latin-1 otherwise, its byte-order mark dropped, and parsed as CSV
with double-quote quoting. Columns are matched by header name, so files whose columns
come in another order land in the same table. Files are spread over tasks by Spark and
parsed with Arrow batches.

Files of a folder may be of any size: their encoding is judged by an aggregation over their
lines, and a task reads a file as a stream. One file is read by one task, since only its start
tells whether a line end is inside quotes.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterable, Iterator
from itertools import islice

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.session import work_dir
from tallyframe.sources.tables import read_table

CATALOG_COLUMNS = ["company_name", "model_name", "mobile_weight", "ram", "front_camera", "back_camera",
                   "processor", "battery_capacity", "screen_size", "launched_price_pakistan",
                   "launched_price_india", "launched_price_china", "launched_price_usa",
                   "launched_price_dubai", "launched_year"]
ROWS_SCHEMA = "file_id bigint, line bigint, " + ", ".join(f"{c} string" for c in CATALOG_COLUMNS)
LONE_CR = re.compile(r"\r(?!\n)")
#: Stands for a lone carriage return while records are read. No decoded text holds a surrogate.
CR_MARK = "\ud800"
#: Bytes of files that a task reads, and records that it returns at once.
TASK_BYTES = 128 << 20
BATCH_RECORDS = 4096
UTF8_BOM = b"\xef\xbb\xbf"


def header_to_column(name: str) -> str:
    """Display header to column name: words lower-cased and joined by underscores,
    parentheses dropped (``Launched Price (USA)`` gives ``launched_price_usa``)."""
    return "_".join(name.replace("(", "").replace(")", "").lower().split())


def decode_file(content: bytes) -> str:
    """UTF-8 when the whole file is valid UTF-8, else Latin-1; a leading BOM dropped."""
    if content.startswith(UTF8_BOM):
        content = content[len(UTF8_BOM):]
    try:
        return content.decode("utf-8")
    except UnicodeDecodeError:
        return content.decode("latin-1")


def catalog_records(lines: Iterable[str]) -> Iterator[tuple]:
    """Records of one file as (line, *catalogue columns), from its lines with their ends; empty
    fields null."""
    csv.field_size_limit(sys.maxsize)
    # Records end at LF or CRLF only; the reader would also end one at a lone CR.
    records = csv.reader(LONE_CR.sub(CR_MARK, line) for line in lines)
    where: dict[str, int] = {}
    for i, name in enumerate(next(records, [])):
        where.setdefault(header_to_column(name), i)
    places = [where.get(c, sys.maxsize) for c in CATALOG_COLUMNS]
    for line, rec in enumerate(records, start=1):
        yield line, *(rec[i].replace(CR_MARK, "\r") or None if i < len(rec) else None for i in places)


def parse_file(file_id: int, content: bytes) -> list[tuple]:
    """Records of one file as (file_id, line, *catalogue columns); empty fields null."""
    return [(file_id, *r) for r in catalog_records(io.StringIO(decode_file(content), newline="\n"))]


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["file_id", "line", *CATALOG_COLUMNS]
    for pdf in batches:
        for fid, content in zip(pdf["file_id"], pdf["content"]):
            yield pd.DataFrame(parse_file(int(fid), bytes(content)), columns=cols).astype({"file_id": "int64", "line": "int64"})


def read_catalog_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Parse every file of a ``(file_id, content, ...)`` table into catalogue rows keyed
    by (file_id, line)."""
    return files.select("file_id", "content").mapInPandas(_parse_batches, ROWS_SCHEMA)


def _parse_streams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for file, modified_at, utf8 in pdf[["file", "modified_at", "utf8"]].itertuples(index=False):
            store, path = fs.FileSystem.from_uri(file)
            with store.open_input_file(path) as stream:
                if stream.read(len(UTF8_BOM)) != UTF8_BOM:
                    stream.seek(0)
                records = catalog_records(io.TextIOWrapper(stream, "utf-8" if utf8 else "latin-1", newline="\n"))
                while some := list(islice(records, BATCH_RECORDS)):
                    out = pd.DataFrame(some, columns=["line", *CATALOG_COLUMNS])
                    out.insert(0, "file", file)
                    out.insert(1, "modified_at", modified_at)
                    yield out


def read_catalog_folder(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Records of every .csv file in a folder tree, keyed by (file, line), with the file's time of
    change: file (its URI), modified_at, line and the catalogue columns.

    The folder must be on storage that all executors reach and pyarrow opens. Spark's readers
    skip names that begin with a dot or an underscore. Each file's URI, size and encoding are
    kept in ``out_dir/files``; empty files are not listed.
    """
    out_dir = out_dir or work_dir(spark, "catalog_folder_read")
    lines = spark.read.text(root, lineSep="\n", recursiveFileLookup=True, pathGlobFilter="*.[cC][sS][vV]")
    about = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"),
             F.col("_metadata.file_modification_time").alias("modified_at")]
    lines.groupBy(*about).agg(F.expr("bool_and(is_valid_utf8(value))").alias("utf8")).write.mode("overwrite").parquet(f"{out_dir}/files")
    files = spark.read.parquet(f"{out_dir}/files")
    tasks = max(files.agg(F.sum("bytes")).first()[0] or 0, 1) // TASK_BYTES + spark.sparkContext.defaultParallelism
    schema = ROWS_SCHEMA.replace("file_id bigint", "file string, modified_at timestamp")
    return files.repartition(tasks, "file").mapInPandas(_parse_streams, schema)


def catalog_files_read(spark: SparkSession, folder: str) -> DataFrame:
    return read_catalog_files(spark, read_table(spark, folder, "catalog_files"))


def same_name(col: str) -> Column:
    """A name as it is compared: lower case, no white space at either end; null if blank."""
    bare = F.regexp_replace(F.lower(col), r"(?U)^\s+|\s+\z", "")
    return F.when(bare != "", bare)


def newest_records(records: DataFrame) -> DataFrame:
    """Each phone's newest record, whole, with the number of its records. A phone is a
    company and model name; ``records`` has the catalogue columns, file_id, line, modified_at."""
    age = ["modified_at", "file_id", "line"]
    phones = records.groupBy(same_name("company_name").alias("_company"), same_name("model_name").alias("_model"))
    newest = phones.agg(F.max(F.struct(*age, *CATALOG_COLUMNS)).alias("r"), F.count(F.lit(1)).alias("records"))
    year = F.when(F.col("r.launched_year").rlike(r"^[0-9]+\z"), F.col("r.launched_year").try_cast("bigint"))
    return newest.select("r.file_id", "r.line", "r.modified_at", *[f"r.{c}" for c in CATALOG_COLUMNS if c != "launched_year"],
                         year.alias("launched_year"), "records")


def _dated_records(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """The records of all exports that name a phone, with their file's modified_at. The others
    are set aside in ``out_dir/unnamed``."""
    files = read_table(spark, folder, "catalog_files")
    read_catalog_files(spark, files).write.mode("overwrite").parquet(f"{out_dir}/records")
    records = spark.read.parquet(f"{out_dir}/records")
    named = same_name("company_name").isNotNull() & same_name("model_name").isNotNull()
    records.where(~named).write.mode("overwrite").parquet(f"{out_dir}/unnamed")
    return records.where(named).join(files.select("file_id", "modified_at"), "file_id")


def catalog_files_merge(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One current catalogue from all exports: each phone's newest record."""
    out_dir = out_dir or work_dir(spark, "catalog_files_merge")
    newest_records(_dated_records(spark, folder, out_dir)).write.mode("overwrite").parquet(f"{out_dir}/catalogue")
    return spark.read.parquet(f"{out_dir}/catalogue")


def record_versions(records: DataFrame) -> DataFrame:
    """Every version of each phone's record, with when it held and what changed.

    A file's record of a phone is its last one. A version is a longest run of successive records
    with equal content, all columns but the names; it starts with its first record, and ends when
    the next one starts. ``records`` is as for :func:`newest_records`.
    """
    phone, content = ["_company", "_model"], [c for c in CATALOG_COLUMNS if c not in ("company_name", "model_name")]
    last = (records.groupBy("file_id", "modified_at", same_name("company_name").alias("_company"), same_name("model_name").alias("_model"))
            .agg(F.max(F.struct("line", *CATALOG_COLUMNS)).alias("r")))
    rows = last.select("file_id", "modified_at", *phone, "r.*")
    by_age = Window.partitionBy(*phone).orderBy("modified_at", "file_id")
    old = rows.withColumn("_old", F.lag(F.struct(*content)).over(by_age))
    differs = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_old.{c}")), F.lit(c)) for c in content]))
    marked = (old.withColumn("changed", F.when(F.col("_old").isNotNull(), F.array_join(differs, ",")))
              .withColumn("_new", F.col("changed").isNull() | (F.col("changed") != "")))
    version = marked.withColumn("version", F.sum(F.col("_new").cast("int")).over(by_age).cast("int"))
    counted = version.withColumn("files", F.count("*").over(Window.partitionBy(*phone, "version")))
    return (counted.where("_new").withColumn("valid_to", F.lead("modified_at").over(by_age))
            .select("file_id", "line", "company_name", "model_name", "version", F.col("modified_at").alias("valid_from"),
                    "valid_to", "files", "changed", *content))


def catalog_files_history(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The history of every phone's record across all exports, written with all its columns."""
    out_dir = out_dir or work_dir(spark, "catalog_files_history")
    record_versions(_dated_records(spark, folder, out_dir)).write.mode("overwrite").parquet(f"{out_dir}/history")
    return spark.read.parquet(f"{out_dir}/history").select(
        "file_id", "line", "company_name", "model_name", "version", "valid_from", "valid_to", "files", "changed")
