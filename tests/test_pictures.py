"""Decoding PNG files written by hand, and the laws of the pixel classifier."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.png import CHANNELS, SIGNATURE, decode_png
from tessera.plans.pictures import pixel_image_classifier, pixel_rows


def png(pixels, colour=2, kinds=(0, 1, 2, 3, 4), palette=b""):
    """A PNG file of height x width x channels bytes whose rows use the filters ``kinds`` in turn."""
    height, width, channels = pixels.shape
    padded = np.zeros((height + 1, width + 1, channels), int)
    padded[1:, 1:] = pixels
    data = b""
    for y in range(1, height + 1):
        kind, row = kinds[y % len(kinds)], padded[y, 1:]
        left, up, corner = padded[y, :-1], padded[y - 1, 1:], padded[y - 1, :-1]
        guess = left + up - corner
        near = np.stack([abs(guess - left), abs(guess - up), abs(guess - corner)]).argmin(axis=0)
        paeth = np.choose(near, [left, up, corner])
        data += bytes([kind]) + ((row - [0, left, up, (left + up) // 2, paeth][kind]) % 256).astype(np.uint8).tobytes()
    header = struct.pack(">IIBBBBB", width, height, 8, colour, 0, 0, 0)
    parts = [(b"IHDR", header), (b"PLTE", palette), (b"IDAT", zlib.compress(data)), (b"IEND", b"")]
    return SIGNATURE + b"".join(struct.pack(">I", len(d)) + k + d + struct.pack(">I", zlib.crc32(k + d)) for k, d in parts)


@pytest.mark.parametrize("colour", sorted(CHANNELS))
def test_every_filter_and_colour_type(colour):
    pixels = np.random.default_rng(colour).integers(0, 256, (11, 7, CHANNELS[colour]), np.uint8)
    palette = np.random.default_rng(9).integers(0, 256, (256, 3), np.uint8)
    want = palette[pixels[:, :, 0]] if colour == 3 else pixels[:, :, :3] if CHANNELS[colour] > 2 else np.repeat(pixels[:, :, :1], 3, axis=2)
    assert (decode_png(png(pixels, colour, palette=palette.tobytes() if colour == 3 else b"")) == want).all()


def test_unreadable_files_are_reported(spark):
    whole = png(np.full((32, 32, 3), 51, np.uint8))
    damaged = whole[:60] + bytes([whole[60] ^ 1]) + whole[61:]
    files = {"a": whole, "null": None, "empty": b"", "cut": whole[:-20], "half": whole[:50], "noise": b"GIF89a" * 9, "damaged": damaged}
    rows = pixel_rows(spark.createDataFrame(list(files.items()), "path string, content binary")).collect()
    assert {r.path for r in rows if r.value is not None} == {"a"}
    assert np.allclose(next(r.value for r in rows if r.path == "a"), [0.2] * 3072)


def test_pixel_classifier_laws(spark, data_root):
    base = f"{data_root}/sf0.1"
    rows = pixel_image_classifier(spark, base).cache()
    files = spark.read.parquet(f"{base}/image_files.parquet").where(F.lower("path").rlike("[.](png|jpe?g)$"))
    assert rows.count() == files.count() and rows.where("not readable and predicted is not null or readable and predicted is null").isEmpty()
    train = rows.where("readable and split = 'train'").groupBy("class").count().orderBy(F.desc("count")).collect()
    assert {r.predicted for r in rows.where("readable").select("predicted").distinct().collect()} <= {r["class"] for r in train}
    test = rows.where("readable and split = 'test'")
    assert test.where("class = predicted").count() > test.where(F.col("class") == train[0]["class"]).count()
    print("accuracy", test.where("class = predicted").count() / test.count(), test.where(F.col("class") == train[0]["class"]).count() / test.count())
    alike = rows.where("readable").join(files, "path").groupBy("content").agg(F.count_distinct("predicted").alias("n"))
    assert alike.where("n > 1").isEmpty()
