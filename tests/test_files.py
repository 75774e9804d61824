"""Raw-file readers: line numbering over many splits, word lists, listing folders, CSV,
LibSVM round trips, image folders and TIFF movies, all on files the tests write."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from oriel.plans.articles import classify_article_files
from oriel.sources import files as R
from oriel.sources.sinks import write_csv, write_libsvm
from oriel.sources.tables import SCHEMAS


def _write(path, text: str) -> str:
    path.write_text(text)
    return str(path)


def test_numbered_lines_are_dense_over_many_splits(spark, tmp_path):
    lines = [f"line {i} " + "x" * (i % 37) for i in range(20_000)]
    a = _write(tmp_path / "a.txt", "\n".join(lines) + "\n")
    _write(tmp_path / "b.txt", "first\n\nthird\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        assert spark.read.text(a).rdd.getNumPartitions() > 10
        got = R.read_numbered_lines(spark, a).orderBy("line_no").collect()
        per_file = R.number_lines(spark.read.text(str(tmp_path))).collect()
        across = R.read_numbered_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [(r.line_no, r.line) for r in got] == list(enumerate(lines))
    by_file = {}
    for r in per_file:
        by_file.setdefault(r.file.rsplit("/", 1)[-1], []).append((r.line_no, r.line))
    assert sorted(by_file["b.txt"]) == [(0, "first"), (1, ""), (2, "third")]
    assert sorted(by_file["a.txt"]) == list(enumerate(lines))
    assert sorted(r.line_no for r in across) == list(range(20_003))
    assert {r.line_no: r.line for r in across}[20_002] == "third"


def test_word_list_keeps_words_as_written(spark, tmp_path):
    path = _write(tmp_path / "words.txt", "mov\nThe\npush\nmov\nthe \nPUSH\n")
    exact = {r.token: r.line_no for r in R.read_word_list(spark, path).collect()}
    assert exact == {"mov": 0, "The": 1, "push": 2, "the ": 4, "PUSH": 5}
    folded = {r.token: r.line_no for r in R.read_word_list(spark, path, lower=True).collect()}
    assert folded == {"mov": 0, "the": 1, "push": 2, "the ": 4}


def test_listings_folder_by_manifest(spark, tmp_path):
    root = tmp_path / "asm"
    root.mkdir()
    _write(root / "s1.asm", ".text:00401000 mov eax, 1\n.text:00401005 ret\n")
    _write(root / "s2.asm", "")
    _write(root / "extra.asm", ".text:1 nop\n")  # a listing outside the manifest
    manifest = spark.createDataFrame([("s1", "train", 3), ("s2", "test", None), ("s3", "train", 1)],
                                     SCHEMAS["malware_samples"])
    lines = sorted(tuple(r) for r in R.read_listings(spark, manifest, str(root)).collect())
    assert lines == [("s1", 0, ".text:00401000 mov eax, 1"), ("s1", 1, ".text:00401005 ret")]
    assert [r.sample_id for r in R.missing_listings(spark, manifest, str(root)).collect()] == ["s3"]


def test_listings_outside_the_manifest_are_not_opened(spark, tmp_path):
    for name in ("s 1%+", "s2", "extra"):
        _write(tmp_path / f"{name}.asm", f".text:1 {name}\n")
    manifest = spark.createDataFrame([("s2", "test", None), ("s 1%+", "train", 1)], SCHEMAS["malware_samples"])
    lines = R.read_listings(spark, manifest, str(tmp_path))
    (tmp_path / "extra.asm").unlink()  # opening it would fail from here on
    assert {(r.sample_id, r.line) for r in lines.collect()} == {("s 1%+", ".text:1 s 1%+"), ("s2", ".text:1 s2")}
    assert R.read_listings(spark, manifest.limit(0), str(tmp_path)).count() == 0


def test_typed_csv_by_column_name(spark, tmp_path):
    path = _write(tmp_path / "people.csv",
                  "char_38,people_id,date,char_10,group_1\n"
                  "7,ppl_1,2022-07-01,True,group 3\n"
                  "oops,ppl_2,2023-01-31,False,\n")
    df = R.read_typed_csv(spark, path, SCHEMAS["people"])
    assert df.schema == SCHEMAS["people"]
    rows = {r.people_id: r for r in df.collect()}
    assert rows["ppl_1"].char_38 == 7 and rows["ppl_1"].char_10 is True and str(rows["ppl_1"].date) == "2022-07-01"
    assert rows["ppl_2"].char_38 is None and rows["ppl_2"].char_10 is False and rows["ppl_2"].group_1 is None
    assert rows["ppl_1"].char_1 is None


def test_csv_keeps_quotes_and_line_breaks(spark, tmp_path):
    rows = [("a", 'say "hi", then\nleave'), ("b", None), ("c", "")]
    df = spark.createDataFrame(rows, "people_id string, group_1 string")
    write_csv(df, str(tmp_path / "csv"), single_file=True)
    assert len(list((tmp_path / "csv").glob("part-*"))) == 1
    back = R.read_typed_csv(spark, str(tmp_path / "csv"), df.schema, multi_line=True)
    assert sorted(map(tuple, back.collect())) == rows


def test_article_files_must_pair(spark, tmp_path):
    # Made-up articles, one per topic; the last test line has no known word.
    words = {"CCAT": "profit", "ECAT": "inflation", "GCAT": "election", "MCAT": "shares"}
    train = _write(tmp_path / "train", "".join(f"{w} the {w}\n" for w in words.values()))
    codes = _write(tmp_path / "codes", "".join(f"{c},X1\n" for c in words))
    test = _write(tmp_path / "test", "election\n\nshares shares\nunseen\n")
    stops = _write(tmp_path / "stops", "the\n")
    got = classify_article_files(spark, train, codes, test, stops).collect()
    assert sorted(map(tuple, got)) == [(0, "GCAT"), (2, "MCAT")]
    short = _write(tmp_path / "short", "CCAT\n")
    with pytest.raises(Exception, match="pair"):
        classify_article_files(spark, train, short, test, stops).collect()


def test_libsvm_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(3, [(2, 5), (200, 1)]), (0, [])],
                               "label int, features array<struct<idx:int,n:bigint>>")
    out = str(tmp_path / "svm")
    write_libsvm(df, out)
    back = sorted(R.read_libsvm(spark, out, 600).collect(), key=lambda r: r.label)
    assert back[0].label == 0.0 and back[0].features.numNonzeros() == 0
    assert back[1].label == 3.0 and back[1].features.size == 600
    assert dict(zip(back[1].features.indices.tolist(), back[1].features.values.tolist())) == {1: 5.0, 199: 1.0}


def _png(rgb: np.ndarray) -> bytes:
    """A minimal 8-bit RGB PNG of ``rgb`` (height x width x 3)."""
    h, w, _ = rgb.shape

    def chunk(kind: bytes, data: bytes) -> bytes:
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))

    raw = b"".join(b"\x00" + rgb[y].astype(np.uint8).tobytes() for y in range(h))
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def test_image_folder_in_rgb_order(spark, tmp_path):
    rng = np.random.default_rng(4)
    img = rng.integers(0, 256, (4, 5, 3), dtype=np.uint8)
    folder = tmp_path / "img"
    folder.mkdir()
    (folder / "00001.png").write_bytes(_png(img))
    (folder / "00002.png").write_bytes(b"not an image")  # a made-up broken file
    rows = R.read_images(spark, str(folder)).orderBy("image_id").collect()
    assert [(r.image_id, r.height, r.width, r.channels) for r in rows] == [
        ("00001.png", 4, 5, 3), ("00002.png", -1, -1, -1)]
    assert rows[1].pixels == b""
    assert bytes(rows[0].pixels) == img.tobytes()


def _tiff(pixels: np.ndarray, big_endian: bool = False) -> bytes:
    """A minimal uncompressed one-channel 16-bit TIFF, one strip."""
    o = ">" if big_endian else "<"
    h, w = pixels.shape
    body = pixels.astype(o + "u2").tobytes()
    entries = [(256, 3, 1, w), (257, 3, 1, h), (258, 3, 1, 16), (259, 3, 1, 1), (262, 3, 1, 1),
               (273, 4, 1, 0), (277, 3, 1, 1), (278, 3, 1, h), (279, 4, 1, len(body))]
    ifd_size = 2 + 12 * len(entries) + 4
    data_at = 8 + ifd_size
    out = (b"MM" if big_endian else b"II") + struct.pack(o + "HI", 42, 8) + struct.pack(o + "H", len(entries))
    for tag, kind, count, value in entries:
        value = data_at if tag == 273 else value
        packed = struct.pack(o + "H", value) + b"\x00\x00" if kind == 3 else struct.pack(o + "I", value)
        out += struct.pack(o + "HHI", tag, kind, count) + packed
    return out + struct.pack(o + "I", 0) + body


def test_tiff_frames_in_file_name_order(spark, tmp_path):
    rng = np.random.default_rng(5)
    frames = [rng.integers(0, 65536, (3, 4)) for _ in range(3)]
    folder = tmp_path / "movie"
    folder.mkdir()
    for i, f in reversed(list(enumerate(frames))):
        (folder / f"image{i:03d}.tiff").write_bytes(_tiff(f, big_endian=i == 1))
    got = {r.t: r for r in R.read_frames(spark, str(folder), "m00.00").collect()}
    assert sorted(got) == [0, 1, 2]
    for t, f in enumerate(frames):
        assert (got[t].dataset, got[t].height, got[t].width) == ("m00.00", 3, 4)
        assert np.array_equal(np.array(got[t].pixels), f.reshape(-1).astype(np.float32))
    assert sorted(r.t for r in R.read_frames(spark, str(folder), "m00.00", stop=2).collect()) == [0, 1]


def test_tiff_rejects_compressed_frames():
    data = bytearray(_tiff(np.zeros((2, 2))))
    at = data.index(struct.pack("<HHI", 259, 3, 1))
    data[at + 8:at + 10] = struct.pack("<H", 5)
    with pytest.raises(ValueError, match="uncompressed"):
        R.decode_tiff(bytes(data))
