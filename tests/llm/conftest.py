"""Small corpora with odd rows; all texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

DOCS = "doc_id long, text string, source string, lang string, _id long, fingerprint string"


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


def invented_text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Nulls, blanks, repeats, spacing variants, mixed scripts and one very long text."""
    base = invented_text(1, 60)
    return [
        None, "", " ", "\n\n", "\t \x0b\x0c\r", base, base, base.replace(" ", "\n", 3), base.replace(" ", "  ", 2),
        base.upper(), "ñandú İstanbul ＡＢＣ 日本語 😀 é", "a b c", "x" * 5000, invented_text(2, 30_000),
        "Released under the MIT License.", "licensed under CC BY-NC 4.0 | a | b", "<|endoftext|> <|STARTOFTEXT|> it's",
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts as documents, with columns whose names operators might use themselves."""
    rows = [(i, t, None if i % 3 == 0 else f"s{i % 4}", None, i, "x") for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
