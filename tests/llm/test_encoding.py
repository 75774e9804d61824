"""Token files and piece ids against the tokenizer libraries' own output."""

from __future__ import annotations

import glob
import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from oriel.llm.pieces import encode_documents
from oriel.llm.texts import read_corpus
from oriel.llm.token_files import read_tokens, token_digests, write_tokens


@pytest.mark.parametrize("which", ["odd", "corpus", "none"])
def test_token_files_hold_the_library_ids(spark, odd_docs, no_docs, corpus_dir, tokenizer_dir, tmp_path, which):
    docs = {"odd": odd_docs, "none": no_docs}.get(which) or read_corpus(spark, corpus_dir)
    name, path = os.path.join(tokenizer_dir, "word_bpe_49k.json"), str(tmp_path / "tokens")
    write_tokens(docs, path, name, end_id=2)
    tokenizer, start, want = Tokenizer.from_file(name), 0, []
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
        want.append((r.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in token_digests(spark, path).collect()) == want


def test_document_columns_are_read_without_tokens(spark, odd_docs, tokenizer_dir, tmp_path):
    path = str(tmp_path / "tokens")
    write_tokens(odd_docs, path, os.path.join(tokenizer_dir, "word_bpe_49k.json"), end_id=2)
    plan = read_tokens(spark, path).where("doc_id = 5").select("n_tokens")._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(doc_id), EqualTo(doc_id,5)]" in plan and "tokens:array" not in plan.split("ReadSchema")[-1]


@pytest.mark.parametrize("which", ["odd", "corpus", "none"])
def test_piece_ids_are_the_library_ids_and_decode_to_the_text(spark, odd_docs, no_docs, corpus_dir, tokenizer_dir, which):
    docs = {"odd": odd_docs, "none": no_docs}.get(which) or read_corpus(spark, corpus_dir)
    name = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=name)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    got = encode_documents(docs, name).collect()
    assert len(got) == len(texts) and all(r.round_trip for r in got)
    assert all(r.piece_ids == library.encode(texts[r.doc_id]) and r.n_pieces == len(r.piece_ids) for r in got)


def test_files_are_laid_out_for_selective_reads(spark, odd_docs, tokenizer_dir, tmp_path):
    path = str(tmp_path / "tokens")
    write_tokens(odd_docs, path, os.path.join(tokenizer_dir, "word_bpe_49k.json"), end_id=2)
    for name in glob.glob(f"{path}/*.parquet"):
        held = pq.ParquetFile(name).metadata
        for group in map(held.row_group, range(held.num_row_groups)):
            columns = {c.path_in_schema.split(".")[0]: c for c in map(group.column, range(group.num_columns))}
            assert "RLE_DICTIONARY" in columns["tokens"].encodings
            assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings and not columns["doc_id"].has_dictionary_page
            assert all(c.has_offset_index and c.has_column_index for c in columns.values())
            assert group.total_byte_size <= 64 * 1024 * 1024
