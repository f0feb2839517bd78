"""Batch inference over image files and preparation of decoded images as model inputs.

Both run in Arrow batches on executors (``mapInPandas``): the model or the numeric work is
set up once per task and applied to many rows at a time. Failures are recorded per row in
an ``error`` column, so one bad file never stops a job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, IntegerType, StringType, StructField, StructType


def embed_table(manifest: DataFrame, files: DataFrame, model_fn: Callable[[], Callable[[list[bytes]], list]],
                batch_size: int = 64) -> DataFrame:
    """Run a user's model over the listed files: (class, name, embedding, error).

    ``manifest`` has (path, class); ``files`` has (path, content) as read by the
    ``binaryFile`` source. ``model_fn`` builds the model once per task and returns a function
    from a list of file contents to a list of vectors. A listed path without a file, or with
    null content, gets the error 'missing'; a batch the model rejects is retried row by row and each failing row
    gets its message.

    The model runs where a file is read, so contents never cross the network; only its vectors
    meet the manifest. It runs on all of ``files``, so leave out what isn't listed when reading.
    """

    def attempt(model, contents: list[bytes]) -> tuple[list, list]:
        try:
            vectors = [[float(x) for x in v] for v in model(contents)]
            if len(vectors) != len(contents):
                raise ValueError(f"{len(vectors)} vectors for {len(contents)} files")
            return vectors, [None] * len(contents)
        except Exception as error:
            if len(contents) == 1:
                return [None], [f"{type(error).__name__}: {error}"]
            single = [attempt(model, [content]) for content in contents]
            return [v[0] for v, _ in single], [e[0] for _, e in single]

    def run(batches):
        model = model_fn()
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                part = pdf.iloc[start : start + batch_size]
                vectors, errors = attempt(model, [bytes(content) for content in part["content"]])
                yield pd.DataFrame({"path": part["path"].to_numpy(), "embedding": vectors, "error": errors})

    found = files.select("path", "content").where("content IS NOT NULL").mapInPandas(run, "path string, embedding array<float>, error string")
    missing = F.when(F.col("found").isNull(), "missing").otherwise(F.col("error"))
    joined = manifest.select("path", "class").join(found.withColumn("found", F.lit(True)), "path", "left")
    return joined.select("class", F.substring_index("path", "/", -1).alias("name"), "embedding", missing.alias("error"))


def resize_bilinear(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Bilinear resize of an H x W x C array with half-pixel centres."""
    h, w = img.shape[:2]
    ys = (np.arange(out_h) + 0.5) * h / out_h - 0.5
    xs = (np.arange(out_w) + 0.5) * w / out_w - 0.5
    ys = np.clip(ys, 0, h - 1)
    xs = np.clip(xs, 0, w - 1)
    y0 = np.floor(ys).astype(int)
    x0 = np.floor(xs).astype(int)
    y1 = np.minimum(y0 + 1, h - 1)
    x1 = np.minimum(x0 + 1, w - 1)
    wy = (ys - y0)[:, None, None]
    wx = (xs - x0)[None, :, None]
    top = img[y0][:, x0] * (1 - wx) + img[y0][:, x1] * wx
    bottom = img[y1][:, x0] * (1 - wx) + img[y1][:, x1] * wx
    return top * (1 - wy) + bottom * wy


def prepare_image(pixels: np.ndarray, resize: int | None, crop: int | None, scale: float | None,
                  mean: Sequence[float] | None, std: Sequence[float] | None) -> np.ndarray:
    """Resize the shorter side, centre-crop, scale and standardise per channel; returns a C x H x W array."""
    img = pixels.astype(np.float64)
    if resize:
        h, w = img.shape[:2]
        if h <= w:
            nh, nw = resize, max(1, round(w * resize / h))
        else:
            nh, nw = max(1, round(h * resize / w)), resize
        img = resize_bilinear(img, nh, nw)
    if crop:
        h, w = img.shape[:2]
        top = max(0, (h - crop) // 2)
        left = max(0, (w - crop) // 2)
        img = img[top:top + crop, left:left + crop]
    if scale:
        img = img * scale
    if mean is not None and std is not None:
        img = (img - np.asarray(mean)) / np.asarray(std)
    return np.transpose(img, (2, 0, 1))


def prepare_image_table(df: DataFrame, key: str = "image", resize: int | None = 256, crop: int | None = 224,
                        scale: float | None = 1 / 255, mean: Sequence[float] | None = (0.485, 0.456, 0.406),
                        std: Sequence[float] | None = (0.229, 0.224, 0.225)) -> DataFrame:
    """Model inputs from decoded images (height, width, channels, data as H x W x C values).

    Every step is optional: pass ``None`` to keep raw sizes or raw 0-255 values.
    """
    schema = StructType([
        StructField(key, StringType()), StructField("inputs", ArrayType(FloatType())),
        StructField("channels", IntegerType()), StructField("height", IntegerType()), StructField("width", IntegerType()),
    ])

    def run(batches):
        for pdf in batches:
            rows = []
            for k, h, w, c, data in zip(pdf[key], pdf["height"], pdf["width"], pdf["channels"], pdf["data"]):
                arr = np.asarray(data, dtype=np.float64).reshape(int(h), int(w), int(c))
                m = None if mean is None else list(mean)[: int(c)]
                s = None if std is None else list(std)[: int(c)]
                out = prepare_image(arr, resize, crop, scale, m, s)
                rows.append((k, out.ravel().astype(np.float32).tolist(), out.shape[0], out.shape[1], out.shape[2]))
            yield pd.DataFrame(rows, columns=[key, "inputs", "channels", "height", "width"])

    return df.select(key, "height", "width", "channels", F.col("data")).mapInPandas(run, schema)
