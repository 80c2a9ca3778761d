"""Document fingerprints made of closed syncmers of words.

A run of ``K`` words is an anchor if the word with the least hash stands first or
last in it. Whether it is depends on these words alone, so texts that share a
passage share its anchors, in the same order. A text counts as having blank words
before and after it; so texts of any length, one word too, have anchors of the
same kind. All of it is built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesframe.llm.ranges import with_blocks

#: Words of an anchor; about two of K runs are anchors.
K = 5
#: Stands for the hash of a blank word, so that one is never the least beside a real word.
BLANK = 2**63 - 1

#: Blocks are sorted on disk if need be, so their number can be bounded; above 200 GB of text they grow instead.
MOST_BLOCKS = 100_000


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with the value worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), then), 1)


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x09-\x0D\x20]+"), "")


def anchors(text: Column) -> Column:
    """Hashes of 32 bits of a text's closed syncmers, in order. Blank and null texts have none."""
    def choose(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - K)
        closed = F.filter(starts, lambda i: F.least(*(F.get(hashes, i + k) for k in range(1, K - 1))) >= F.least(F.get(hashes, i), F.get(hashes, i + K - 1)))
        return F.transform(closed, lambda i: F.xxhash64(F.slice(hashes, i + 1, K)).bitwiseAND(0xFFFFFFFF))

    def found(words: Column) -> Column:
        blanks = F.array_repeat(F.lit(BLANK), K - 1)
        hashes = F.concat(blanks, F.transform(words, lambda w: F.xxhash64(w)), blanks)
        return F.when(F.size(words) > 0, let(hashes, choose)).otherwise(F.array().cast("array<bigint>"))

    return let(split_words(text), found)


def fingerprint(found: Column) -> Column:
    """Anchors as text: eight hexadecimal digits each, in order."""
    return F.array_join(F.transform(found, lambda x: F.lower(F.lpad(F.hex(x), 8, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of all distinct anchors that both have; 1 if neither has any."""
    every = F.size(F.array_union(a, b))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / every)


def with_next(docs: DataFrame, chars: int) -> DataFrame:
    """Add anchors, next_text and next_anchors; next is the next lower id, after the last the first.

    Rows (id, text) are sorted in blocks by id. The first row of each
    block is also put at the end of the block before it, and only one row for
    each block is broadcast to find these. Null ids come first, equal ids by text.
    """
    rows = with_blocks(docs, "id", "text", "block", chars, most=MOST_BLOCKS)
    every = Window.orderBy("block")
    first = (rows.groupBy("block").agg(F.max("id").alias("id"))
             .select(F.col("id").alias("first_id"), F.coalesce(F.lead("block").over(every), F.first("block").over(every)).alias("block")))
    guests = rows.drop("block").join(F.broadcast(first), F.col("id").eqNullSafe(F.col("first_id"))).drop("first_id")
    order = Window.partitionBy("block").orderBy("guest", F.desc_nulls_first("id"), "text")
    return (rows.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))
            .withColumn("anchors", anchors(F.col("text")))
            .withColumns({"next_text": F.lead("text").over(order), "next_anchors": F.lead("anchors").over(order)})
            .where(~F.col("guest")).drop("guest", "block"))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", chars: int = 2_000_000) -> DataFrame:
    """Fingerprint every text and a copy whose last third comes from the next document.

    The next document is that with the next lower id; after the lowest comes the
    highest. The last floor(n/3) of a text's n characters give way to as many
    from the start of the next text, or all it has. Returns id_col, n_chars,
    edited_text, fingerprint, edited_fingerprint, and the likeness (0 to 1) of
    the fingerprint to that of the edited text (near_edited) and of the next
    document (near_next). Null texts are empty. A table of one row is its own next.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = with_next(docs.select(F.col(id_col).alias("id"), text.alias("text")), chars)
    n = F.length("text")
    moved = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - moved), F.substring("next_text", F.lit(1), moved))
    return (rows.withColumn("edited_text", edited).withColumn("edited_anchors", anchors(F.col("edited_text")))
            .select(F.col("id").alias(id_col), n.cast("bigint").alias("n_chars"), "edited_text",
                    fingerprint(F.col("anchors")).alias("fingerprint"), fingerprint(F.col("edited_anchors")).alias("edited_fingerprint"),
                    likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
                    likeness(F.col("anchors"), F.col("next_anchors")).alias("near_next")))
