"""Exact duplicates by naming blocks: texts are equal when they end with the same name, and no hash decides.

Every normalised text is cut into blocks of a fixed size. Distinct blocks are
sorted and named by their places. Names of adjacent blocks are then named in
pairs in the same way, which halves the names of a document, until it has one.
Names are integers that only equal values share, so a document's last name,
with the number of rounds it took, stands for its whole text.

Built from DataFrame functions alone.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.llm.tables import kept

BLOCK = 8192  # bytes of text in a block
#: Values are sorted within this many buckets; a name is its bucket and the place there.
BUCKETS = 1 << 20
PLACES = 1 << 40
#: Groups that the places of one value are gathered in, so that a value found everywhere is never in one row.
PARTS = 1024


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def with_names(values: DataFrame) -> DataFrame:
    """Give each ``value`` an integer name: equal values have the same one, different values different ones.

    ``values`` also has row, at, of and doc, which are carried. Each task first
    gathers the places of equal values, so that a value repeated everywhere
    travels once for each part.
    """
    dealt = values.withColumn("part", F.spark_partition_id() % PARTS)
    gathered = dealt.groupBy("value", "part").agg(F.collect_list(F.struct("row", "at", "of", "doc")).alias("places"))
    sorted_values = Window.partitionBy("bucket").orderBy("value")
    return (gathered.withColumn("bucket", F.pmod(F.xxhash64("value"), F.lit(BUCKETS)))
            .withColumn("name", F.col("bucket") * PLACES + F.dense_rank().over(sorted_values))
            .select("name", F.inline("places")))


def block_names(documents: DataFrame, block: int = BLOCK) -> DataFrame:
    """The last name of every row of ``documents``: doc (doc_id, text_sha256), row, rounds and name."""
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                            lower_ascii(F.coalesce("text", F.lit(""))).cast("binary").alias("data"))
    # A generator keeps the normalised text from being computed again for each block.
    texts = rows.select("row", "doc_id", F.inline(F.array(F.struct("data"))))
    count = F.greatest(F.ceil(F.octet_length("data") / block), F.lit(1)).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.substring("data", i * block + 1, F.lit(block)))
    doc = F.struct("doc_id", F.sha2("data", 256).alias("text_sha256"))
    values = texts.select("row", count.alias("of"), doc.alias("doc"), F.posexplode(blocks).alias("at", "value")) \
        .withColumn("doc", F.when(F.col("at") == 0, F.col("doc")))
    finished, rounds = None, 0
    while True:
        names = kept(with_names(values), "block-names")
        done = names.where("of = 1").select("row", "doc", F.lit(rounds).alias("rounds"), "name")
        finished = done if finished is None else finished.unionByName(done)
        rest = names.where("of > 1")
        if rest.isEmpty():
            return finished
        of_place = lambda place: F.max(F.when(F.col("at") % 2 == place, F.col("name")))
        pairs = (rest.groupBy("row", F.floor(F.col("at") / 2).cast("int").alias("pair"))
                 .agg(of_place(0).alias("left"), of_place(1).alias("right"), F.max("doc").alias("doc"),
                      F.max("of").alias("of")))
        values = pairs.select("row", F.col("pair").alias("at"), F.ceil(F.col("of") / 2).cast("int").alias("of"), "doc",
                              F.struct("left", "right").alias("value"))
        rounds += 1


def exact_duplicates(documents: DataFrame, block: int = BLOCK) -> DataFrame:
    """Group documents whose texts are identical once A-Z are in lower case.

    Returns a row for every row of ``documents`` (doc_id, text; other columns are
    ignored): doc_id, keep_id (the largest doc_id of its group, whose row stays),
    group_size, kept and text_sha256 (of the normalised text in UTF-8, lowercase
    hex). Null texts count as empty. Of rows that repeat the largest doc_id one
    stays; a null doc_id is smaller than any other.
    """
    names = kept(block_names(documents, block).select("row", "doc.*", "rounds", "name"), "document-names")
    groups = (names.groupBy("rounds", "name")
              .agg(F.max(F.struct("doc_id", "row")).alias("stays"), F.count(F.lit(1)).alias("size"))
              .where(F.col("size") > 1))
    # Written out, so that a join with the documents can split a large group.
    groups = kept(groups.select("rounds", "name", "stays", "size"), "equal-texts")
    alone = F.col("size").isNull()
    return names.join(groups, ["rounds", "name"], "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("stays.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("stays.row") == F.col("row"))).alias("kept"), "text_sha256")
