"""Readers of raw input files: text lines, word lists, listing folders, CSV,
LibSVM, image folders and TIFF movies.

Each reader returns a DataFrame in the shape of the matching table in
:mod:`oriel.sources.tables`, so every job runs unchanged on raw files or on
Parquet copies of them.
"""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oriel.functions.common import checked_broadcast

_FILE = "_metadata.file_path"
_BLOCK = "_metadata.file_block_start"


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line (``value``) of the text files at ``path``, on any Hadoop file system."""
    return spark.read.text(path)


def number_lines(lines: DataFrame, per_file: bool = True) -> DataFrame:
    """Adds a dense 0-based ``line_no`` to a DataFrame read with ``spark.read.text``, and ``file``.

    Lines are numbered in file order, from 0 in each file (or across all files
    in path order when ``per_file`` is false). No task sees more than its own
    split: rows are counted per input split, the split counts (one row per
    split) are prefix-summed, and each row adds its position within its
    split, taken from ``monotonically_increasing_id``. Both scans plan the
    same splits, so the positions agree. Number before any filter. The
    split table has one short row per input split (about one per 128 MB of
    text), so numbering across files orders it in a single window.
    """
    tagged = lines.select(F.col(_FILE).alias("file"), F.col(_BLOCK).alias("block"),
                          F.monotonically_increasing_id().alias("_mid"), "value")
    splits = tagged.groupBy("file", "block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    order = Window.partitionBy("file").orderBy("block") if per_file else Window.orderBy("file", "block")
    offsets = splits.select("file", "block", "_first",
                            (F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, -1))).alias("_before"))
    offsets = offsets.select("file", "block", "_first", F.coalesce("_before", F.lit(0)).alias("_before"))
    return (tagged.join(checked_broadcast(offsets), ["file", "block"])
            .select("file", (F.col("_before") + F.col("_mid") - F.col("_first")).cast("long").alias("line_no"),
                    F.col("value").alias("line")))


def read_numbered_lines(spark: SparkSession, path: str | list[str], per_file: bool = False) -> DataFrame:
    """(line_no, line): every line with its dense 0-based position, across files in path order."""
    return number_lines(spark.read.text(path), per_file=per_file).select("line_no", "line")


def read_word_list(spark: SparkSession, path: str, lower: bool = False) -> DataFrame:
    """(token, line_no): the distinct words of a one-word-per-line file, each at its first line.

    Words are kept exactly as written (no trimming); ``lower`` folds case first.
    """
    lines = read_numbered_lines(spark, path)
    token = F.lower("line") if lower else F.col("line")
    return (lines.select(token.alias("token"), "line_no")
            .groupBy("token").agg(F.min("line_no").alias("line_no")))


def _sample_id(file_col: str = "file", suffix: str = ".asm") -> F.Column:
    # Spark encodes file names as in a URL, but leaves a plus sign as it is.
    name = F.url_decode(F.replace(F.substring_index(F.col(file_col), "/", -1), F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(name, "\\" + suffix + "$", "")


def read_listings(spark: SparkSession, manifest: DataFrame, root: str, suffix: str = ".asm") -> DataFrame:
    """(sample_id, line_no, line): lines of ``<root>/<sample_id><suffix>`` for every manifest sample.

    The id comes from the file name and line numbers start at 0 in each file.
    Files that the manifest does not name are left out of the scan and never opened.
    """
    files = spark.read.option("pathGlobFilter", f"*{suffix}").text(root)
    named = _listing_files(spark, files, suffix).join(manifest.select("sample_id"), "sample_id", "left_semi")
    # A part of the file names that the scan itself keeps on the driver.
    names = [r.name for r in named.collect()]
    return number_lines(files.where(F.col("_metadata.file_name").isin(names)), per_file=True).select(
        _sample_id("file", suffix).alias("sample_id"), "line_no", "line")


def _listing_files(spark: SparkSession, files: DataFrame, suffix: str) -> DataFrame:
    """(name, sample_id) of the files of a scan, from its file index; no file is read."""
    return spark.createDataFrame([(path.rsplit("/", 1)[-1],) for path in files.inputFiles()], "name string").select(
        "name", _sample_id("name", suffix).alias("sample_id"))


def missing_listings(spark: SparkSession, manifest: DataFrame, root: str, suffix: str = ".asm") -> DataFrame:
    """Manifest rows whose listing file does not exist; an empty file counts as present.

    The names come from the scan's file index, the listing Spark already
    keeps on the driver to plan any file scan (scans skip empty files, so
    they cannot tell an empty listing from a missing one); no file is read.
    """
    files = spark.read.option("pathGlobFilter", f"*{suffix}").text(root)
    return manifest.join(_listing_files(spark, files, suffix), "sample_id", "left_anti")


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """CSV with a header line, read with declared column types (dates as yyyy-MM-dd).

    Columns are matched by name, so the file's column order does not matter;
    declared columns the file lacks come back null. An
    unquoted empty field is null; quotes inside a value are doubled. ``multi_line`` allows line breaks inside quoted values; Spark then
    reads each file in one task, so large inputs should come in many files.
    """
    # A null marker that no text holds keeps quoted empty values apart from missing ones.
    reader = spark.read.options(header=True, escape='"', multiLine=multi_line, nullValue="\0")
    header = reader.csv(path).columns
    raw = reader.schema(
        T.StructType([T.StructField(c, T.StringType()) for c in header])).csv(path)
    cols = []
    for field in schema.fields:
        if field.name in header:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_libsvm(spark: SparkSession, path: str, width: int) -> DataFrame:
    """(label, features) from LibSVM text: one-based indexes in the file, zero-based in the vector."""
    return spark.read.format("libsvm").option("numFeatures", width).load(path)


def read_images(spark: SparkSession, path: str) -> DataFrame:
    """(image_id, height, width, channels, pixels) of every image file in a folder.

    Files are decoded by Spark's image source (BGR byte order, row stride of
    width x channels); the colour channels are reordered to RGB, alpha kept
    last, so the rows match the photos table. A file that fails to decode comes
    with sizes of -1 and no pixels, which the photo jobs put in quarantine.
    """
    images = spark.read.format("image").option("dropInvalid", False).load(path)

    @F.pandas_udf("binary")
    def to_rgb(data: pd.Series, channels: pd.Series) -> pd.Series:
        out = []
        for raw, c in zip(data, channels):
            px = np.frombuffer(raw, dtype=np.uint8).reshape(-1, max(int(c), 1))
            if c >= 3:
                px = np.concatenate([px[:, 2::-1], px[:, 3:]], axis=1)
            out.append(px.tobytes())
        return pd.Series(out)

    img = images.select("image.*")
    return img.select(F.substring_index("origin", "/", -1).alias("image_id"), "height", "width",
                      F.col("nChannels").alias("channels"), to_rgb("data", "nChannels").alias("pixels"))


# TIFF tags read from the first image directory.
_WIDTH, _LENGTH, _BITS, _COMPRESSION, _STRIP_OFFSETS, _SAMPLES, _STRIP_COUNTS = 256, 257, 258, 259, 273, 277, 279
_TYPE_SIZES = {1: 1, 3: 2, 4: 4}  # BYTE, SHORT, LONG


def decode_tiff(data: bytes) -> tuple[int, int, np.ndarray]:
    """(height, width, pixels) of an uncompressed one-channel 8- or 16-bit TIFF, first image only."""
    order = {b"II": "<", b"MM": ">"}.get(data[:2])
    if order is None or struct.unpack(order + "H", data[2:4])[0] != 42:
        raise ValueError("not a TIFF file")
    (ifd,) = struct.unpack(order + "I", data[4:8])
    (n,) = struct.unpack(order + "H", data[ifd:ifd + 2])
    tags = {}
    for i in range(n):
        tag, kind, count, raw = struct.unpack(order + "HHI4s", data[ifd + 2 + 12 * i: ifd + 14 + 12 * i])
        size = _TYPE_SIZES.get(kind)
        if size is None:
            continue
        fmt = order + {1: "B", 2: "H", 4: "I"}[size] * count
        if size * count <= 4:
            tags[tag] = struct.unpack(fmt, raw[:size * count])
        else:
            (at,) = struct.unpack(order + "I", raw)
            tags[tag] = struct.unpack(fmt, data[at:at + size * count])
    if tags.get(_COMPRESSION, (1,))[0] != 1 or tags.get(_SAMPLES, (1,))[0] != 1:
        raise ValueError("only uncompressed one-channel TIFF frames are supported")
    bits = tags.get(_BITS, (8,))[0]
    if bits not in (8, 16):
        raise ValueError(f"unsupported TIFF sample size: {bits} bits")
    width, height = tags[_WIDTH][0], tags[_LENGTH][0]
    body = b"".join(data[o:o + c] for o, c in zip(tags[_STRIP_OFFSETS], tags[_STRIP_COUNTS]))
    dtype = np.dtype(order + ("u1" if bits == 8 else "u2"))
    pixels = np.frombuffer(body, dtype=dtype, count=height * width)
    return height, width, pixels.astype(np.float32)


def read_frames(spark: SparkSession, path: str, dataset: str, stop: int | None = None) -> DataFrame:
    """(dataset, t, height, width, pixels) of a folder of TIFF frames, t in file-name order.

    Frames are numbered from the file listing alone (content is not read for
    that; one short row per frame file), and ``stop`` keeps only the first
    frames before any file is decoded.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.tif*").load(path)
    names = files.select("path")
    numbered = names.select("path", (F.row_number().over(Window.orderBy("path")) - 1).cast("int").alias("t"))
    if stop is not None:
        numbered = numbered.where(F.col("t") < stop)

    @F.pandas_udf("height int, width int, pixels array<float>")
    def decode(content: pd.Series) -> pd.DataFrame:
        rows = [decode_tiff(bytes(c)) for c in content]
        return pd.DataFrame({"height": [r[0] for r in rows], "width": [r[1] for r in rows],
                             "pixels": [r[2] for r in rows]})

    frames = files.select("path", "content").join(numbered, "path")
    return frames.select(F.lit(dataset).alias("dataset"), "t", decode("content").alias("f")).select(
        "dataset", "t", "f.height", "f.width", "f.pixels")
