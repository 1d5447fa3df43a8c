"""Labelled image files as Spark jobs: indexing, preprocessing and embedding.

Files are rows of (image_id, path, content). Path parsing and labelling are Spark
expressions and a join with the class list; contents are never joined or sent back. Header
reading, validation, decoding, resizing and the frozen network run inside tasks on
Arrow batches with numpy.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions import png

PATH_FORM = r"^(train|val)/([^/]+)/([^/]+)$"
SIZE = 224
# Per-channel normalisation of the pretrained network's inputs (RGB mean and deviation).
CHANNEL_MEAN = (0.485, 0.456, 0.406)
CHANNEL_STD = (0.229, 0.224, 0.225)


#: Preprocessed images returned at once: about 5 MB at the usual size.
IMAGES_AT_ONCE = 8


def _header_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        ws, hs, ok = [], [], []
        for content in pdf["content"]:
            data = bytes(content)
            head = png.read_header(data)
            ws.append(head[0] if head else None)
            hs.append(head[1] if head else None)
            ok.append(png.is_complete(data))
        yield pdf.drop(columns="content").assign(
            width=pd.array(ws, dtype="Int32"), height=pd.array(hs, dtype="Int32"), decodable=ok)


def placed_images(files: DataFrame) -> DataFrame:
    """(image_id, path, split, class_name, content) of the files at
    ``<train|val>/<class>/<name>.png``, the extension in any case."""
    return (files.where(F.col("path").rlike(PATH_FORM) & F.lower(F.col("path")).endswith(".png"))
            .select("image_id", "path", F.regexp_extract("path", PATH_FORM, 1).alias("split"),
                    F.regexp_extract("path", PATH_FORM, 2).alias("class_name"), "content"))


def class_labels(placed: DataFrame) -> DataFrame:
    """(class_name, label): the classes that have training images, in code point order from 0.
    The numbering runs over one row per class."""
    return (placed.where(F.col("split") == "train").select("class_name").distinct()
            .withColumn("label", (F.row_number().over(Window.orderBy("class_name")) - 1).cast("int")))


def index_images(files: DataFrame) -> DataFrame:
    """(image_id, path, split, class_name, label, width, height, decodable) of
    :func:`placed_images`; label is null for a class without training images."""
    placed = placed_images(files)
    schema = "image_id bigint, path string, split string, class_name string, width int, height int, decodable boolean"
    return (placed.mapInPandas(_header_batches, schema).join(class_labels(placed), "class_name", "left")
            .select("image_id", "path", "split", "class_name", "label", "width", "height", "decodable"))


def split_counts(index: DataFrame) -> DataFrame:
    return (index.groupBy("split", "class_name")
            .agg(F.count(F.lit(1)).alias("images"), F.count_if(F.col("decodable")).alias("decodable"))
            .orderBy(F.desc("images"), "split", "class_name"))


def flip_flag(path_col: str, split_col: str, seed: int) -> F.Column:
    """Horizontal flip for about half of the training images, fixed by path and seed."""
    return (F.col(split_col) == "train") & (F.pmod(F.xxhash64(F.lit(seed), F.col(path_col)), F.lit(2)) == 0)


def _normalised(img: np.ndarray) -> np.ndarray:
    """Channels-last values from 0 to 1, normalised per channel."""
    return (img - np.array(CHANNEL_MEAN, np.float32)) / np.array(CHANNEL_STD, np.float32)


def _compact(img: np.ndarray) -> bytes:
    """The bytes that :func:`compact_pixel_array` reads, of channels-last values from 0 to 1."""
    levels = _normalised(np.repeat(np.arange(256, dtype=np.float32)[:, None] / 255, 3, axis=1)).T
    places = np.rint(img * 255).astype(np.uint8).transpose(2, 0, 1)
    steps = np.diff(places, axis=1, prepend=np.uint8(0))
    return zlib.compress(levels.astype("<f4").tobytes() + steps.tobytes(), 4)


def _preprocess_batches(size: int, compact: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, IMAGES_AT_ONCE):
                some, pixels = batch.slice(start, IMAGES_AT_ONCE), []
                for content, flip in zip(some["content"], some["flipped"]):
                    img = png.decode_rgb(content.as_py())
                    if img is not None:
                        img = np.clip(png.resize_bilinear(img, size, size)[:, ::-1 if flip.as_py() else 1], 0.0, 1.0)
                        img = _compact(img) if compact else _normalised(img).transpose(2, 0, 1).astype("<f4").tobytes()
                    pixels.append(img)
                yield some.set_column(some.num_columns - 1, "pixels", pa.array(pixels, pa.binary()))
    return run


def preprocess_images(placed: DataFrame, size: int = SIZE, flip_seed: int | None = 42, compact: bool = False) -> DataFrame:
    """Decode the images of :func:`placed_images`, resize them to size x size (bilinear), flip
    about half of the training images (none without ``flip_seed``), scale to [0, 1] and normalise
    per channel. pixels holds the channel-first image as little-endian float32 bytes (3 * size *
    size values), which moves through Arrow as one buffer per image; files that do not decode are
    left out.

    With ``compact``, for images that are kept, resized images have 8 bits a channel, as image
    files do, and pixels is compressed; :func:`compact_pixel_array` reads it."""
    flipped = F.lit(False) if flip_seed is None else flip_flag("path", "split", flip_seed)
    rows = placed.select("image_id", "split", "class_name", flipped.alias("flipped"), "content")
    schema = "image_id bigint, split string, class_name string, flipped boolean, pixels binary"
    return rows.mapInArrow(_preprocess_batches(size, compact), schema).where(F.col("pixels").isNotNull())


def frozen_feature_network(size: int = SIZE, grid: int = 8, dims: int = 128, seed: int = 7):
    """A fixed (never trained) feature extractor used when no pretrained weights are
    available: average-pool each channel to grid x grid, then a fixed random projection
    with ReLU. Returns a function from an (n, 3 * size * size) batch to (n, dims)."""
    rng = np.random.default_rng(seed)
    w = rng.standard_normal((3 * grid * grid, dims)).astype(np.float32) / np.sqrt(3 * grid * grid)
    step = size // grid

    def forward(batch: np.ndarray) -> np.ndarray:
        x = batch.reshape(-1, 3, grid, step, grid, step).mean(axis=(3, 5)).reshape(len(batch), -1)
        return np.maximum(x @ w, 0.0).astype(np.float32)
    return forward


def pixel_array(pixels: bytes, size: int = SIZE) -> np.ndarray:
    """The (3, size, size) float32 image held in a ``pixels`` value."""
    return np.frombuffer(pixels, dtype="<f4").reshape(3, size, size)


def compact_pixel_array(pixels: bytes, size: int = SIZE) -> np.ndarray:
    """The (3, size, size) float32 image held in a compact ``pixels`` value: zlib data of each
    channel's 256 normalised values, then each pixel's place among them, less that of the pixel above."""
    data = zlib.decompress(pixels)
    levels = np.frombuffer(data, "<f4", 3 * 256).reshape(3, 256)
    steps = np.frombuffer(data, np.uint8, offset=levels.nbytes).reshape(3, size, size)
    return np.stack([of[place] for of, place in zip(levels, np.cumsum(steps, axis=1, dtype=np.uint8))])


def _embed_batches(make_model: Callable[[], Callable[[np.ndarray], np.ndarray]],
                   batch_size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = make_model()
        for batch in batches:
            for start in range(0, batch.num_rows, batch_size):
                some = batch.slice(start, batch_size)
                x = np.stack([np.frombuffer(v.as_buffer(), dtype="<f4") for v in some["pixels"]])
                features = pa.array(list(np.asarray(model(x), dtype=np.float32)), pa.list_(pa.float32()))
                yield some.set_column(some.num_columns - 1, "features", features)
    return run


def embed_images(pre: DataFrame, make_model: Callable[[], Callable[[np.ndarray], np.ndarray]] | None = None,
                 batch_size: int = 32, size: int = SIZE) -> DataFrame:
    """Run a frozen network over every preprocessed image: one feature vector per image.
    ``make_model`` is called once per task and returns a function from an
    (n, 3 * size * size) float32 batch to (n, dims) features; images go through it in
    batches of ``batch_size``."""
    run = _embed_batches(make_model or (lambda: frozen_feature_network(size)), batch_size)
    return pre.select("image_id", "split", "class_name", "pixels").mapInArrow(
        run, "image_id bigint, split string, class_name string, features array<float>")
