"""Fast exact encoding of whole texts with a word-level BPE of the tokenizers library.

The tokenizer file must drop white space and split words by itself, so that the
ids of a text are the ids of its white-space separated words one after another.
A batch of texts is then encoded word by word, each distinct word once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Spark runs one task per core, so the tokenizer must not start threads of its own.
os.environ["TOKENIZERS_PARALLELISM"] = "false"

# Letters whose lower case is one letter and that are already in composed form.
PLAIN = "A-Za-zÀ-ÖØ-öø-ÿ"
MARKS = r".,;:!?#$%&*"
PLAIN_WORD = f"^(?P<core>[{PLAIN}]+)(?P<marks>[{MARKS}]*)$"
ENCODE_AT_ONCE = 20_000
SLICE_BYTES = 16 << 20


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` with about ``most`` bytes each; a longer text is a range of its own.

    Workers are used again by later tasks, so what a batch no longer needs goes
    back to the system afterwards.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > most:
            yield start, i
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes)
    pa.default_memory_pool().release_unused()


class WordEncoder:
    """Encodes texts with the tokenizer file at ``path``; special tokens are not added."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if not spec["model"].get("end_of_word_suffix") or spec["pre_tokenizer"]["type"] != "Sequence":
            raise ValueError(f"{path} is not a word-level BPE that marks the ends of words")
        self.whole = Tokenizer.from_file(path)
        suffix = spec["model"]["end_of_word_suffix"]
        vocabulary = spec["model"]["vocab"]
        self.size = max(self.whole.get_vocab_size(), max(vocabulary.values()) + 1)
        self.ends_word = np.zeros(self.size, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        # The same model for single words that are already lower-case and split.
        spec["normalizer"] = None
        spec["pre_tokenizer"] = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True,
                                 "use_regex": False}
        spec["added_tokens"] = []
        self.split = Tokenizer.from_str(json.dumps(spec))

    def _plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of split lower-case words and the number of ids of each word."""
        ids = [np.empty(0, np.uint32)]
        for i in range(0, len(words), ENCODE_AT_ONCE):
            part = words[i:i + ENCODE_AT_ONCE]
            groups = [part[j:j + 64] for j in range(0, len(part), 64)]
            coded = self.split.encode_batch_fast(groups, is_pretokenized=True, add_special_tokens=False)
            ids += [np.array(x.ids, np.uint32) for x in coded]
        flat = np.concatenate(ids)
        ends = np.flatnonzero(self.ends_word[flat]) + 1
        if len(ends) != len(words):
            raise ValueError("the tokenizer does not end each word with one token")
        return flat, np.diff(ends, prepend=0)

    def _other(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.empty(0, np.uint32)], []
        for i in range(0, len(words), ENCODE_AT_ONCE):
            coded = [x.ids for x in self.whole.encode_batch_fast(words[i:i + ENCODE_AT_ONCE],
                                                                 add_special_tokens=False)]
            counts += map(len, coded)
            ids.append(np.fromiter((t for x in coded for t in x), np.uint32))
        return np.concatenate(ids), np.array(counts, np.int64)

    def _vocabulary(self, words: pa.Array) -> pa.ListArray:
        """The ids of each of the distinct ``words``."""
        parts = pc.extract_regex(words, PLAIN_WORD)
        plain = pc.is_valid(parts).to_numpy(zero_copy_only=False)
        cores = pc.utf8_lower(parts.field("core")).filter(pa.array(plain)).dictionary_encode()
        marks = parts.field("marks").filter(pa.array(plain)).dictionary_encode()
        others = words.filter(pa.array(~plain))
        coded = [self._plain(cores.dictionary.to_pylist()), self._other(marks.dictionary.to_pylist()),
                 self._other(others.to_pylist())]
        ids = np.concatenate([x for x, _ in coded])
        counts = np.concatenate([n for _, n in coded] + [np.zeros(1, np.int64)])
        units = _lists(counts, ids)
        # Every word is two units: a core and its marks, or another word and nothing.
        pairs = np.full((len(words), 2), len(counts) - 1, np.int64)
        pairs[plain, 0] = cores.indices.to_numpy()
        pairs[plain, 1] = len(cores.dictionary) + marks.indices.to_numpy()
        pairs[~plain, 0] = len(cores.dictionary) + len(marks.dictionary) + np.arange(len(others))
        taken = units.take(pa.array(pairs.ravel()))
        return pa.ListArray.from_arrays(pa.array(taken.offsets.to_numpy()[::2]), taken.values)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array and where each text's ids start (one more than texts).

        A null text has no ids.
        """
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.values.dictionary_encode()
        ids = self._vocabulary(coded.dictionary).take(coded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets.to_numpy()].astype(np.int64)


def _lists(counts: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)),
                                    pa.array(values))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per tokenizer file and Python worker."""
    return WordEncoder(path)
