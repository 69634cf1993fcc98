"""Rules that tell readable documents from junk, and remove lines shared across a site.

Only DataFrame functions are used. A document's own text is measured first:
length, symbols, repeated lines and repeated phrases. Then lines that many
documents of one site share are removed, and a document that consisted mostly of
such lines is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.site_lines import RATIO, SPACE, SPACE_RUN, boilerplate_lines, line_key, lines_of
from tickerflow.llm.tables import Bundle

ADDED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "n_common_words", "kept")


def normalised(line: Column) -> Column:
    """A line in lower case without surrounding white space."""
    return F.lower(F.btrim(line, F.lit(SPACE)))


def words_of(text: Column) -> Column:
    """The parts of ``text`` between ASCII white space; none for a null or blank text."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE_RUN, -1))


def with_repeated_words(frame: DataFrame, measures: list[str], window: int = 3) -> DataFrame:
    """Add n_repeat_words: how many of ``_words`` lie in a window found at least twice in the text.

    It and the ``measures`` already in ``frame`` come out of a generator, which
    filters on them do not pass: pushed down, a filter would repeat all this work
    for every word.

    Windows are compared by 64-bit keys. Only texts that hold a repeated key at
    all sort their windows to find where the repeats are.
    """
    names = [c for c in frame.columns if c != "_words"]
    size = F.size("_words")
    keys = F.when(size >= window, F.transform(
        F.slice("_words", F.lit(1), F.greatest(size - (window - 1), F.lit(1))),
        lambda word, i: F.xxhash64(word, *[F.get("_words", i + k) for k in range(1, window)])))
    keyed = frame.select(*names, keys.alias("_keys"))
    repeats = F.size(F.array_distinct("_keys")) < F.size("_keys")
    ordered = keyed.select(*names, F.when(repeats, F.sort_array(F.transform(
        "_keys", lambda key, i: F.struct(key.alias("key"), i.alias("at"))))).alias("_order"))
    same = lambda a, i: F.coalesce(F.get("_order", i)["key"] == a["key"], F.lit(False))
    places = F.sort_array(F.transform(F.filter("_order", lambda a, i: F.when(i > 0, same(a, i - 1)).otherwise(False)
                                               | same(a, i + 1)), lambda a: a["at"]))
    placed = ordered.select(*names, places.alias("_places"))
    # Each repeated window covers the words up to the next repeated window.
    covered = F.aggregate(
        F.transform("_places", lambda at, i: F.least(F.lit(window), F.coalesce(F.get("_places", i + 1) - at,
                                                                               F.lit(window)))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    repeated = F.coalesce(covered, F.lit(0).cast("long")).alias("n_repeat_words")
    return placed.select(*[c for c in names if c not in measures], F.inline(F.array(F.struct(*measures, repeated))))


def apply_quality_rules(documents: DataFrame, least_words: int = 50, most_repeated: float = 0.5,
                        ratio: float = RATIO, least_pages: int = 5, least_left: float = 0.3) -> DataFrame:
    """Measure every document, remove lines common on its site, and judge it.

    ``documents`` has text and source. All columns are returned; text has lost
    the lines that over ``ratio`` of the site's documents, and more than
    ``least_pages``, share after normalisation; exact copies count as one document
    there. Added (replacing columns of the same names): n_words, word_chars, n_symbols (of #*$%&|<>), n_dup_lines,
    n_repeat_words, base_failed (under ``least_words`` words, or over
    ``most_repeated`` of them in repeated phrases), n_common_words (words on
    removed lines) and kept: false if base_failed or if less than
    ``least_left`` of the words is left.

    A null text has no words and fails; a document without a source shares no
    lines; repeated rows are judged alike and kept as rows.
    """
    common = boilerplate_lines(documents, normalised, ratio, least_pages)
    bundle = Bundle(documents, ("text", "source"), ADDED)
    lines = F.filter(lines_of(F.col("text")), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    worded = bundle.rows.withColumns({"_words": words_of(F.col("text")), "_lines": lines})
    measures = {
        "n_words": F.size("_words"),
        "word_chars": F.char_length(F.array_join("_words", "")),
        "n_symbols": F.coalesce(F.regexp_count("text", F.lit(r"[#*$%&|<>]")), F.lit(0)),
        "n_dup_lines": F.coalesce(F.size("_lines") - F.size(F.array_distinct("_lines")), F.lit(0)),
    }
    carried = ["text", "source", "_others"]
    measured = worded.select(*carried, "_words", *[m.cast("long").alias(n) for n, m in measures.items()])
    repeated = with_repeated_words(measured, list(measures))
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > F.lit(most_repeated) * F.col("n_words"))
    judged = repeated.withColumn("base_failed", failed)
    joined = judged.join(common, F.col("source") == F.col("_site"), "left")
    is_common = lambda line: F.coalesce(F.array_contains(F.col("_common"), line_key(line, normalised)), F.lit(False))
    marked = joined.withColumn("_removed", F.when(F.col("_common").isNotNull(),
                                                  F.filter(lines_of(F.col("text")), is_common)))
    lost = F.aggregate("_removed", F.lit(0).cast("long"), lambda total, line: total + F.size(words_of(line)))
    counted = marked.withColumn("n_common_words", F.coalesce(lost, F.lit(0).cast("long")))
    left = F.filter(lines_of(F.col("text")), lambda line: ~F.array_contains(F.col("_removed"), line))
    text = F.when(F.size("_removed") > 0, F.array_join(left, "\n")).otherwise(F.col("text"))
    verdict = ~F.col("base_failed") & (F.col("n_words") - F.col("n_common_words")
                                       >= F.lit(least_left) * F.col("n_words"))
    # Again through a generator, so that a filter on the verdict does not repeat the work.
    result = counted.select("source", "_others", *measures, "n_repeat_words", "base_failed",
                            F.inline(F.array(F.struct(text.alias("text"), "n_common_words", verdict.alias("kept")))))
    return result.select(*bundle.restored())
