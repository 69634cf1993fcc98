"""Small corpora for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

WORDS = ["the", "market", "opened", "higher", "Banks", "fell;", "ASEAN", "été", "don't", "12", "über", "a"]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def corpus(spark):
    """Documents with copies, near copies, shared passages and lines, odd white space, nulls and a repeated row."""
    rng = random.Random(3)
    passage = sentence(rng, 60)
    rows = [(i, sentence(rng, rng.randrange(20, 200)), "en", f"site{i % 3}") for i in range(40)]
    rows += [(100 + i, rows[i][1], "en", "site0") for i in range(3)]
    rows += [(200 + i, rows[9][1] + f" {i}", "en", "site1") for i in range(4)]
    rows += [(300 + i, f"{sentence(rng, 30)}\n{passage}\t{sentence(rng, 30)}", "en", "site2") for i in range(5)]
    rows += [(400 + i, f"Sign in here\n{sentence(rng, 80)}\n\nAll rights reserved", "en", "site3") for i in range(12)]
    rows += [(500, None, None, None), (501, "", "en", "site0"), (502, " \n\t ", "en", "site0"), (503, "one", "en", None),
             (504, "so so so " * 400, "en", "site1"), (None, sentence(rng, 50), "en", "site1"),
             (505, "<|endoftext|> x  \r\n y\x0b😀", "en", "site1"), rows[5]]
    # Columns whose names operators use themselves.
    return spark.createDataFrame([(*row, 1, "own") for row in rows],
                                 "doc_id long, text string, lang string, source string, spans int, kept string").cache()
