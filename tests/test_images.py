import struct
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tallyframe.functions import png
from tallyframe.operators import classification as CL
from tallyframe.operators import images as IM


def _png(width, height, pixels, color=2):
    """A generated PNG of the given pixels (height x width x channels, uint8)."""
    raw = b"".join(b"\x00" + pixels[y].tobytes() for y in range(height))

    def chunk(t, d):
        return struct.pack(">I", len(d)) + t + d + struct.pack(">I", zlib.crc32(t + d) & 0xFFFFFFFF)
    ihdr = struct.pack(">IIBBBBB", width, height, 8, color, 0, 0, 0)
    return png.SIGNATURE + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


def test_png_validation_and_decode():
    px = np.zeros((3, 4, 3), dtype=np.uint8)
    px[0, 0] = (255, 0, 0)
    data = _png(4, 3, px)
    assert png.read_header(data) == (4, 3) and png.is_complete(data)
    assert not png.is_complete(data[:-5]) and png.read_header(data[:-5]) == (4, 3)
    bad_crc = bytearray(data)
    bad_crc[-9] ^= 1
    assert not png.is_complete(bytes(bad_crc))
    img = png.decode_rgb(data)
    assert img.shape == (3, 4, 3) and img[0, 0, 0] == 1.0 and img[0, 0, 1] == 0.0
    gray = _png(2, 2, np.array([[[0], [255]], [[255], [0]]], dtype=np.uint8), color=0)
    assert png.decode_rgb(gray)[0, 1].tolist() == [1.0, 1.0, 1.0]


@pytest.mark.parametrize("size", [(1, 1), (3, 2), (9, 13), (20, 17)])
def test_interlaced_png_equals_the_plain_one(size):
    """The pictures are made up here; the interlaced one holds the same pixels in seven passes."""
    width, height = size
    px = np.random.default_rng(1).integers(0, 256, (height, width, 3)).astype(np.uint8)
    raw = b""
    for x0, y0, dx, dy in [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]:
        part = px[y0::dy, x0::dx].astype(int)
        for row in part if part.size else []:
            # Filter 1: each sample as its difference from the pixel to the left.
            raw += b"\x01" + (np.diff(row, axis=0, prepend=0) % 256).astype(np.uint8).tobytes()

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))

    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 1)
    made = png.SIGNATURE + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")
    assert np.array_equal(png.decode_rgb(made), png.decode_rgb(_png(width, height, px)))


def test_index_labels_and_counts(spark):
    px = np.full((2, 2, 3), 7, dtype=np.uint8)
    good = _png(2, 2, px)
    rows = [(1, "train/b/img_1.png", good), (2, "train/a/img_2.PNG", good), (3, "val/c/img_3.png", good[:-4]),
            (4, "test/a/img_4.png", good), (5, "train/a/notes.txt", good), (6, "val/a/img_6.png", good)]
    files = spark.createDataFrame(rows, "image_id bigint, path string, content binary")
    idx = {r.image_id: r for r in IM.index_images(files).collect()}
    assert set(idx) == {1, 2, 3, 6}
    assert idx[2].label == 0 and idx[1].label == 1 and idx[3].label is None and idx[6].label == 0
    assert idx[3].decodable is False and idx[3].width == 2
    counts = {(r.split, r.class_name): (r.images, r.decodable) for r in IM.split_counts(IM.index_images(files)).collect()}
    assert counts[("val", "c")] == (1, 0)


CLASSES = "class_name string, label int"


def test_filters_are_undone_as_defined():
    """Rows made up here, of every filter and several sizes, against the definition byte by byte."""
    rng = np.random.default_rng(3)
    for height, width, bpp, kinds in [(1, 1, 1, 5), (1, 5, 3, 5), (7, 1, 4, 5), (9, 13, 3, 5), (20, 8, 2, 3), (3, 30, 1, 5)]:
        lines = rng.integers(0, 256, (height, width * bpp + 1)).astype(np.uint8)
        lines[:, 0] = rng.integers(0, kinds, height)
        want = np.zeros((height + 1, (width + 1) * bpp), int)
        for y in range(height):
            for x in range(width * bpp):
                a, b, c = int(want[y + 1, x]), int(want[y, x + bpp]), int(want[y, x])
                nearest = min((abs(b - c), 0, a), (abs(a - c), 1, b), (abs(a + b - 2 * c), 2, c))[2]
                want[y + 1, x + bpp] = (int(lines[y, x + 1]) + (0, a, b, (a + b) // 2, nearest)[lines[y, 0]]) % 256
        assert (png._unfilter(lines.tobytes(), height, width * bpp, bpp) == want[1:, bpp:]).all()


def test_many_small_images_in_one_task(spark):
    """Their pixels together exceed what one Arrow batch can hold."""
    tiny = _png(1, 1, np.zeros((1, 1, 3), np.uint8))
    files = spark.range(4000).coalesce(1).selectExpr("id image_id", "concat('train/a/', id, '.png') path").withColumn("content", F.lit(tiny))
    assert IM.preprocess_images(IM.placed_images(files)).agg(F.sum(F.length("pixels"))).first()[0] == 4000 * 3 * 224 * 224 * 4


def test_preprocess_and_embed(spark):
    px = np.zeros((2, 2, 3), dtype=np.uint8)
    px[:, 0] = (255, 255, 255)
    data = _png(2, 2, px)
    rows = [(i, f"{'train' if i % 2 else 'val'}/a/img_{i}.png", data) for i in range(1, 9)]
    files = spark.createDataFrame(rows, "image_id bigint, path string, content binary")
    indexed = IM.placed_images(files)
    pre = IM.preprocess_images(indexed, size=8).collect()
    assert len(pre) == 8
    for r in pre:
        img = IM.pixel_array(r.pixels, 8)
        white_left = img[0, 0, 0] > img[0, 0, 7]
        assert white_left != r.flipped
        assert np.isclose(img[0, 0, 0 if not r.flipped else 7], (1.0 - 0.485) / 0.229)
        assert not (r.flipped and r.split == "val")
    feats = IM.embed_images(IM.preprocess_images(indexed, size=8), lambda: (lambda x: x[:, :4] * 2), size=8).collect()
    assert len(feats) == 8 and all(len(r.features) == 4 for r in feats)


def test_images_are_embedded_a_few_at_a_time():
    pixels = np.random.default_rng(6).random((100, 3 * 224 * 224), np.float32)
    batch = pa.record_batch({"image_id": list(range(100)), "pixels": pa.array([p.tobytes() for p in pixels], pa.binary())})
    tracemalloc.start()
    out = pa.Table.from_batches(IM._embed_batches(lambda: lambda x: x[:, :2], 8)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert out["image_id"].to_pylist() == list(range(100)) and peak < batch.nbytes / 5
    assert np.array_equal(np.array(out["features"].to_pylist(), np.float32), pixels[:, :2])
