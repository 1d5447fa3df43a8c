"""Read a folder tree of labelled training images, <train|val>/<class>/<name>.png, as a table.

Spark's file readers skip empty files and names that begin with a dot or an underscore. Here
tasks list the class folders and read the files themselves, so every file counts. The folder
must be on storage that all executors reach: a shared mount, or any store with a URI that
pyarrow opens.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.images import class_labels
from tallyframe.session import work_dir

TASK_BYTES = 64 << 20
#: Contents that a task returns at once.
BATCH_BYTES = 16 << 20


def _found(store: fs.FileSystem, folder: str, kind: fs.FileType, recursive: bool = False) -> list[fs.FileInfo]:
    found = store.get_file_info(fs.FileSelector(folder, allow_not_found=True, recursive=recursive))
    return [info for info in found if info.type == kind]


def list_images(spark: SparkSession, root: str) -> DataFrame:
    """(path, split, class_name, bytes) of every file below a class folder whose name ends in
    .png, in any case; path is relative to ``root``. A class folder is listed in one task."""
    def classes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, top = fs.FileSystem.from_uri(root)
        for pdf in batches:
            yield pd.DataFrame([(split, info.base_name) for split in pdf["split"]
                                for info in _found(store, f"{top}/{split}", fs.FileType.Directory)], columns=["split", "class_name"])

    def files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, top = fs.FileSystem.from_uri(root)
        for pdf in batches:
            for split, name in pdf.itertuples(index=False):
                found = _found(store, f"{top}/{split}/{name}", fs.FileType.File, recursive=True)
                yield pd.DataFrame([(info.path[len(top.rstrip("/")) + 1:], split, name, info.size) for info in found
                                    if info.base_name.lower().endswith(".png")], columns=["path", "split", "class_name", "bytes"])

    splits = spark.createDataFrame([("train",), ("val",)], "split string")
    return (splits.mapInPandas(classes, "split string, class_name string").repartition("split", "class_name")
            .mapInPandas(files, "path string, split string, class_name string, bytes bigint"))


def import_image_folder(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the image table, with each file's content, to ``out_dir/images``; return all but
    the contents: path, split, class_name, label (see :func:`class_labels`), bytes and sha256."""
    out_dir = out_dir or work_dir(spark, "image_folder_import")
    list_images(spark, root).write.mode("overwrite").parquet(f"{out_dir}/files")
    listed = spark.read.parquet(f"{out_dir}/files")
    tasks = 1 + (listed.agg(F.sum("bytes")).first()[0] or 0) // TASK_BYTES

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, top = fs.FileSystem.from_uri(root)
        for pdf in batches:
            # Files are read until they fill a batch; a larger one is a batch of its own.
            for _, some in pdf.groupby(pdf["bytes"].cumsum() // BATCH_BYTES):
                contents = []
                for path in some["path"]:
                    with store.open_input_stream(f"{top}/{path}", compression=None) as stream:
                        contents.append(stream.read())
                yield some.drop(columns="bytes").assign(content=contents)

    (listed.join(class_labels(listed), "class_name", "left").select("path", "split", "class_name", "label", "bytes").repartition(tasks, "path")
     .mapInPandas(read, "path string, split string, class_name string, label int, content binary")
     .select("*", F.length("content").cast("bigint").alias("bytes"), F.sha2("content", 256).alias("sha256"))
     .write.mode("overwrite").parquet(f"{out_dir}/images"))
    return spark.read.parquet(f"{out_dir}/images").drop("content")
