"""CSV reading and writing with the quoting rules the reports use.

Reading takes cells such as NA and N/A as missing, and keeps records that don't fit their
header apart, with their full text.

Writing keeps text exactly (no trimming), quotes fields by doubling quotes, writes an
empty string as an empty field and always writes a header row, also for an empty
result. Output is a folder of part files, one per task, so large results are written
in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


#: Cells that mean a missing value, besides empty ones; case and spaces count.
MISSING = ["NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>", "#N/A", "#NA", "#N/A N/A",
           "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]
MISFIT = "_record"


def read_csv(spark: SparkSession, path: str, schema: StructType, missing: Sequence[str] = tuple(MISSING),
             line_end: str | None = None) -> DataFrame:
    """The records of a CSV file or folder with header rows, as the columns of ``schema``, found
    by name. Cells that are empty or in ``missing``, quoted or not, are null; all others stay as
    they are, line ends and outer spaces included.

    The column ``_record`` is null but for records that don't fit: those with too few or too many
    cells hold their full text there, and those with a cell that is not of its column's type hold
    their cells as CSV. ``line_end`` is found by the reader unless given.
    """
    reader = spark.read.options(header="true", escape='"', multiLine="true", enforceSchema="false", columnPruning="false")
    reader = reader.option("lineSep", line_end) if line_end else reader
    names = reader.csv(path).columns
    text = StructType()
    for name in [*names, MISFIT]:
        text = text.add(name, StringType())
    read = reader.option("columnNameOfCorruptRecord", MISFIT).schema(text).csv(path)
    read = read.withColumns({c: F.when(~F.col(c).isin("", *missing), F.col(c)) for c in names})
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in schema.fields}
    wrong = [F.col(c).isNotNull() & value.isNull() for c, value in typed.items()]
    misfit = F.coalesce(MISFIT, F.when(reduce(Column.__or__, wrong), F.to_csv(F.struct(*names))))
    return read.select(*[value.alias(c) for c, value in typed.items()], misfit.alias(MISFIT))


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a UTF-8 CSV folder with a header, replacing what is there."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
