"""Document operators against plain versions of their rules, on whole small corpora and empty ones."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerflow.llm import (byte_bpe, exact_dedup, line_dedup, packing, quality_rules, simhash, site_lines, substring_dedup,
                            token_files)
from tests.llm.conftest import sentence
from tickerflow.session import state_folder


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_byte_bpe_equals_tiktoken(corpus, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.tiktoken"
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    coded = sorted((r.doc_id or -1, r.ids) for r in byte_bpe.encode_documents(corpus, path).collect())
    assert coded == sorted((r.doc_id or -1, expected.encode_ordinary(r.text or "")) for r in corpus.collect())
    for row in byte_bpe.round_trip(corpus.where("doc_id is not null").dropDuplicates(["doc_id"]), path) \
            .join(corpus.select("doc_id", "text").distinct(), "doc_id").collect():
        assert row.exact and row.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()


def encoded(corpus, tokenizers):
    tokenizer = Tokenizer.from_file(f"{tokenizers}/word_bpe_49k.json")
    return [(r.doc_id, np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4"))
            for r in corpus.collect()]


def test_packing_places_every_id_once(corpus, tokenizers):
    window = 64
    pieces = packing.pack_documents(corpus, f"{tokenizers}/word_bpe_49k.json", window).collect()
    texts = encoded(corpus, tokenizers)
    expected = Counter((doc, at, len(ids[at:at + window]), zlib.crc32(ids[at:at + window].tobytes()), len(ids))
                       for doc, ids in texts for at in range(0, len(ids), window))
    assert Counter((p.doc_id, p.start, p.length, p.ids_crc32, p.doc_tokens) for p in pieces) == expected
    used = Counter()
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == used[piece.sequence_id]
        used[piece.sequence_id] += piece.length
    assert max(used.values()) <= window
    assert len(used) <= 1.05 * sum(used.values()) / window + 1


def test_tightest_window_first():
    windows = packing.OpenWindows(10)
    for window, room in enumerate((9, 4, 6)):
        windows.put(window, room)
    assert [windows.take_tightest(n) for n in (5, 5, 5, 4, 1)] == [(2, 6), (0, 9), None, (1, 4), None]


def test_token_table_gives_back_every_document(spark, corpus, tokenizers):
    path = state_folder(spark, "tokens")
    token_files.write_token_table(corpus, path, f"{tokenizers}/word_bpe_49k.json")
    rows = token_files.read_token_table(spark, path).orderBy("start").collect()
    texts = encoded(corpus, tokenizers)
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == Counter(
        (doc, len(ids), zlib.crc32(ids.tobytes())) for doc, ids in texts)
    assert [r.doc_id for r in rows] == sorted((doc for doc, _ in texts), key=lambda d: (d is not None, d))
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    assert [ids.tolist() for ids in token_files.document_ids(spark, path, 5)] == [dict(texts)[5].tolist()] * 2


def test_passages_that_occur_twice_go(corpus):
    texts = [(r.doc_id, words(r.text)) for r in corpus.collect()]
    seen = Counter(tuple(w[i:i + 35]) for _, w in texts for i in range(len(w) - 34))
    expected = Counter()
    for doc, w in texts:
        gone = {i + k for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for k in range(35)}
        expected[doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    for bucket in (substring_dedup.BUCKET, 2):
        found = substring_dedup.drop_repeated_passages(corpus, bucket=bucket)
        assert found.columns == [*corpus.columns, "n_words", "n_removed"]
        assert Counter((r.doc_id, r.n_words, r.n_removed, " ".join(words(r.text))) for r in found.collect()) == expected


def test_near_duplicates_equal_all_pairs(corpus):
    prints = {}
    for row in corpus.collect():
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        shingles = [" ".join(w[i:i + 4]) for i in range(max(1, len(w) - 3))] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[row.doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {doc: doc for doc in prints if doc is not None}
    changed = True
    while changed:
        changed = False
        for a in group:
            for b in group:
                if group[a] > group[b] and (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a], changed = group[b], True
    rows = simhash.near_duplicate_groups(corpus).collect()
    assert {r.doc_id: r.fingerprint % 2 ** 64 for r in rows} == prints and len(rows) == corpus.count()
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == group
    left = simhash.drop_near_duplicates(corpus).collect()
    assert sorted(r.doc_id for r in left if r.doc_id is not None) == sorted(set(group.values()))


def test_equal_texts_equal_plain_groups(spark, corpus):
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    # Made-up texts that differ only in case, in one late letter, or in length by a block.
    long = "ab" * 100
    extra = [(600, long, 0), (601, long.upper(), 0), (602, long[:-1] + "c", 0), (603, long[:192], 0), (604, "É", 0),
             (605, "é", 0), (606, long, 0), (607, "ONE", 0)]
    frame = corpus.select("doc_id", "text", F.lit(0).alias("value")).unionByName(
        spark.createDataFrame(extra, "doc_id long, text string, value int"))
    rows = frame.collect()
    groups = {}
    for row in rows:
        groups.setdefault(lower(row.text), []).append(-1 if row.doc_id is None else row.doc_id)
    expected = Counter((-1 if r.doc_id is None else r.doc_id, max(groups[lower(r.text)]), len(groups[lower(r.text)]),
                        hashlib.sha256(lower(r.text).encode()).hexdigest()) for r in rows)
    for block in (exact_dedup.BLOCK, 32):
        found = exact_dedup.exact_duplicates(frame, block).na.fill(-1, ["doc_id", "keep_id"]).collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
        stay = Counter(lower for lower in (r.text_sha256 for r in found if r.kept))
        assert set(stay.values()) == {1} and len(stay) == len(groups)
        assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_different_texts_under_one_id_stay(spark):
    # Made-up texts: two documents share an id, and each has a near copy or an exact one.
    one, two = (" ".join(f"{name}{i}" for i in range(300)) for name in ("red", "blue"))
    rows = [(1, one), (1, two), (1, one), (1, one + " end"), (2, two + " end"), (3, one)]
    left = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text[:3]) for r in left) == [(1, "blu"), (1, "red")]


def test_large_meetings_are_split_without_losing_links(spark):
    values = [(i * 2 ** 40 + j,) for i in range(5) for j in range(40)]
    frame = spark.createDataFrame(values, "fingerprint long")
    from tickerflow.operators.graph import connected_components
    groups = [Counter(r.component for r in connected_components(simhash.close_links(frame, 4, part)).collect())
              for part in (1000, 7)]
    assert groups[0] == groups[1]


def test_quality_rules_equal_plain_counts(corpus):
    for row in quality_rules.apply_quality_rules(corpus).join(
            corpus.selectExpr("doc_id", "text as original").distinct(), "doc_id").collect():
        w = words(row.original)
        lines = [line for line in (row.original or "").split("\n") if words(line)]
        seen = Counter(zip(w, w[1:], w[2:]))
        again = {i + k for i, key in enumerate(zip(w, w[1:], w[2:])) if seen[key] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(again))
        assert row.base_failed == (len(w) < 50 or 100 * len(again) > 50 * len(w))
        assert not (row.base_failed and row.kept)


def common_lines(rows, ratio, least, normal):
    """The boilerplate lines of each site by plain counting; exact copies are one page."""
    pages, found = {}, {}
    for text, site in {(text, site) for _, text, site in rows if text is not None and site is not None}:
        pages.setdefault(site, []).append({normal(line) for line in text.split("\n") if words(line)})
    for site, sets in pages.items():
        counts = Counter(line for lines in sets for line in lines)
        found[site] = {line for line, n in counts.items() if n > least and n > ratio * len(sets)}
    return found


def check_site_lines(spark, rows):
    """Compare both users of site boilerplate with plain counts; return the ids that the quality rules keep."""
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string")
    strip = lambda line: line.strip(" \t\n\x0b\x0c\r")
    common = common_lines(rows, site_lines.RATIO, 5, strip)
    bare = lambda text, site, normal, common: None if text is None else "\n".join(
        line for line in text.split("\n") if normal(line) not in common.get(site, ()))
    found = Counter((r.doc_id, r.text) for r in line_dedup.drop_site_boilerplate(pages).collect())
    assert found == Counter((doc, bare(text, site, strip, common)) for doc, text, site in rows)
    lower = lambda line: strip(line).lower()
    common = common_lines(rows, site_lines.RATIO, 5, lower)
    judged = Counter((r.doc_id, r.text, r.kept) for r in quality_rules.apply_quality_rules(pages).collect())
    expected = Counter()
    for doc, text, site in rows:
        left, w = bare(text, site, lower, common), words(text)
        grams = list(zip(w, w[1:], w[2:]))
        seen = Counter(grams)
        again = {i + k for i, gram in enumerate(grams) if seen[gram] > 1 for k in range(3)}
        expected[doc, left, len(w) >= 50 and 2 * len(again) <= len(w) and len(words(left)) >= 0.3 * len(w)] += 1
    assert judged == expected
    return {doc for doc, _, keeps in judged if keeps}


def test_site_lines_equal_plain_counts(spark, corpus):
    check_site_lines(spark, [(r.doc_id, r.text, r.source) for r in corpus.collect()])


def test_menus_go_however_little_else_the_pages_hold(spark):
    # Made-up sites whose pages are a menu of four lines and a few words of their own.
    rng = random.Random(6)
    for pages, menu, own in ((100, 20, 20), (40, 22, 20), (100, 24, 10), (300, 22, 10)):
        lines = "\n".join(sentence(rng, menu) for _ in range(4))
        rows = [(i, f"{lines}\n{sentence(rng, own)}", "site") for i in range(pages)]
        assert not check_site_lines(spark, rows)


def test_articles_copied_on_part_of_a_site_keep_their_lines(spark):
    # Made-up pages: a menu on all of them, and 40 copies of an article that differ in one word each.
    rng = random.Random(5)
    rows = [(i, f"home news contact\n{sentence(rng, 90)}", "site") for i in range(600)]
    article = sentence(rng, 120)
    rows += [(1000 + i, f"home news contact\n{article}\nedition {i}", "site") for i in range(40)]
    assert len(check_site_lines(spark, rows)) == 640


def test_empty_tables(corpus, tokenizers):
    none = corpus.limit(0)
    path = f"{tokenizers}/word_bpe_49k.json"
    for found in (packing.pack_documents(none, path), substring_dedup.drop_repeated_passages(none),
                  simhash.drop_near_duplicates(none), quality_rules.apply_quality_rules(none),
                  line_dedup.drop_site_boilerplate(none), exact_dedup.exact_duplicates(none),
                  byte_bpe.round_trip(none, f"{tokenizers}/byte_bpe_50k.tiktoken")):
        assert found.count() == 0
