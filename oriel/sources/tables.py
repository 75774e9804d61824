"""Declared schemas of the raw inputs and a reader that enforces them.

Reading with a declared schema keeps jobs independent of what a file happens
to infer, and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_PEOPLE_FIELDS = (
    [T.StructField("people_id", T.StringType())]
    + [T.StructField(f"char_{i}", T.StringType()) for i in range(1, 10)]
    + [T.StructField("group_1", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(f"char_{i}", T.BooleanType()) for i in range(10, 38)]
    + [T.StructField("char_38", T.IntegerType())]
)

_ACTIVITY_FIELDS = (
    [
        T.StructField("people_id", T.StringType()),
        T.StructField("activity_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("activity_category", T.StringType()),
    ]
    + [T.StructField(f"char_{i}", T.StringType()) for i in range(1, 11)]
    + [
        T.StructField("outcome", T.ByteType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

_IMAGE_FIELDS = [
    T.StructField("label", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("pixels", T.BinaryType()),
]

_FRAMES = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("t", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("pixels", T.ArrayType(T.FloatType())),
])

SCHEMAS: dict[str, T.StructType] = {
    "articles": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("text", T.StringType()),
    ]),
    "article_codes": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("codes", T.StringType()),
    ]),
    "stop_words": T.StructType([T.StructField("term", T.StringType())]),
    "term_stems": T.StructType([
        T.StructField("term", T.StringType()),
        T.StructField("stem", T.StringType()),
    ]),
    "asm_tokens": T.StructType([
        T.StructField("kind", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("token", T.StringType()),
    ]),
    "malware_samples": T.StructType([
        T.StructField("sample_id", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("label", T.IntegerType()),
    ]),
    "asm_lines": T.StructType([
        T.StructField("sample_id", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "byte_lines": T.StructType([
        T.StructField("sample_id", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "people": T.StructType(_PEOPLE_FIELDS),
    "activities": T.StructType(_ACTIVITY_FIELDS),
    "photos": T.StructType([
        T.StructField("image_id", T.StringType()),
        T.StructField("split", T.StringType()),
        *_IMAGE_FIELDS,
    ]),
    "heldout_photos": T.StructType([T.StructField("image_id", T.StringType()), *_IMAGE_FIELDS]),
    "photo_manifest": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "movie_frames": _FRAMES,
    "training_movie_frames": _FRAMES,
    "training_movie_cells": T.StructType([
        T.StructField("cell_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.ArrayType(T.IntegerType()))),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).articles``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
