"""Mixing sources to target weights by Sainte-Lague apportionment of equal blocks of words.

The corpus is cut into blocks of ``block_words`` words.  Sources share as many blocks as
the corpus has, by highest quotients target / (2k - 1); each source's blocks are shared
among its shards (seeded splits of its documents) the same way, and each shard then takes
its quota by a seeded, evenly spread selection of its blocks.  A document's part follows
from the blocks it covers, so no block is ever a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.llm.texts import with_own_number
from feedmart.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
DEFAULT_WEIGHTS = (5, 2, 1)
SHARD_ROWS = 2_000


def source_targets(sources: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Adds ``target`` to a table of (source, source_size).

    Sources in code point order (null last) get the weights in turn and share the sum of all
    sizes by them.  A target stops at ``max_repeats`` times its source's size and the excess is
    shared again: with sources sorted by size per weight, the capped ones come first, and the
    rest share what the capped ones leave.
    """
    everything = Window.partitionBy()
    by_room = everything.orderBy("room_per_weight", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        ((F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1).cast("int"),
    )
    level = (F.col("total") - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / (
        F.col("total_weight") - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return (
        sources.withColumn("weight", weight)
        .withColumn("room", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("room_per_weight", F.col("room") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything).cast("double"))
        .withColumn("total_weight", F.sum("weight").over(everything))
        .withColumn("level", level)
        .withColumn("open", F.when(F.col("room") >= F.col("level") * F.col("weight"), F.struct("room_per_weight", "level")))
        .withColumn("level", F.min("open").over(everything)["level"])
        .withColumn("target", F.least("room", F.coalesce(F.col("level") * F.col("weight"), F.col("room"))))
        .select(*sources.columns, "target")
    )


def apportion(rows: DataFrame, within: list[str], name: str, share: str, seats: str, out: str) -> DataFrame:
    """Sainte-Lague: the ``seats`` of each ``within`` group go to its rows by highest share / (2k - 1).

    Two divisors bracket the last seat, so that only about two seats per row have to be ranked.
    Equal quotients go to the smaller ``name``.  Rows with a share of zero get none.
    """
    group = Window.partitionBy(*within)
    slack, whole = F.count(F.lit(1)).over(group) / 2, F.sum(share).over(group)
    seats_at = lambda n: F.floor(F.coalesce(F.try_divide(F.col(share) * F.greatest(n, F.lit(0.0)), whole), F.lit(0.0)) + 0.5)
    bracketed = rows.withColumn("sure", seats_at(F.col(seats) - slack)).withColumn("most", seats_at(F.col(seats) + slack))
    bracketed = bracketed.withColumn("open_seats", F.col(seats) - F.sum("sure").over(group))
    seat = F.explode_outer(F.when(F.col("most") > F.col("sure"), F.sequence(F.col("sure") + 1, F.col("most"))))
    quotient = F.col(share) / (2 * F.col("seat") - 1)
    ranked = bracketed.withColumn("seat", seat).withColumn(
        "place", F.row_number().over(group.orderBy(quotient.desc_nulls_last(), F.col(name).asc_nulls_last(), "seat"))
    )
    won = F.count(F.when(F.col("seat").isNotNull() & (F.col("place") <= F.col("open_seats")), 1))
    return ranked.groupBy(*rows.columns).agg((F.first("sure") + won).alias(out))


def _words_selected(position: Column, block_words: int) -> Column:
    """Words before ``position`` that lie in blocks selected once more than the shard's others.

    Block j is selected when (j * extra + offset) div blocks steps up after it: an even spread
    of ``extra`` of the shard's ``blocks``, begun at a seeded offset.
    """
    block = F.floor(position / block_words)
    steps = lambda j: F.floor((j * F.col("extra") + F.col("start_at")) / F.greatest("blocks", F.lit(1)))
    inside = (position - block * block_words) * (steps(block + 1) - steps(block))
    return steps(block) * block_words + inside


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = DEFAULT_WEIGHTS,
    max_repeats: int = 3,
    block_words: int = 32,
    seed: int = 11,
) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of ``docs``.

    ``size`` counts the words of ``text`` (null: none), ``taken`` the words the mix takes of
    the document, repeats counted; it is at most ``max_repeats`` times the size.  A null source
    is a source of its own.  The same rows and seed give the same result; rows that repeat a
    doc_id are separate documents.  An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    ).checkpoint()

    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows"))
    sources = source_targets(sources, weights, max_repeats)
    corpus_blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words)
    sources = apportion(sources.withColumn("seats", corpus_blocks), [], "source", "target", "seats", "source_blocks")
    sources = sources.withColumn("shards", F.ceil(F.col("source_rows") / SHARD_ROWS)).checkpoint()

    same_source = F.col("source").eqNullSafe(F.col("of_source"))
    placed = sized.join(
        F.broadcast(sources.select(F.col("source").alias("of_source"), "shards")) if sources.count() <= 100_000
        else sources.select(F.col("source").alias("of_source"), "shards"),
        same_source,
    ).select("doc_id", "source", "size", F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), "shards").alias("shard"))

    shards = placed.groupBy("source", "shard").agg(F.sum("size").alias("words"))
    shards = shards.join(sources.withColumnRenamed("source", "of_source"), same_source).drop("of_source")
    shards = apportion(shards, ["source"], "shard", "words", "source_blocks", "quota")
    shards = (
        shards.withColumn("blocks", F.ceil(F.col("words") / block_words))
        .withColumn("quota", F.least("quota", F.col("blocks") * max_repeats))
        .withColumn("times", F.floor(F.col("quota") / F.greatest("blocks", F.lit(1))))
        .withColumn("extra", F.col("quota") - F.col("times") * F.col("blocks"))
        .withColumn("start_at", F.pmod(F.xxhash64("source", "shard", F.lit(seed)), F.greatest("blocks", F.lit(1))))
        .select(F.col("source").alias("of_source"), F.col("shard").alias("of_shard"), "source_size", "target",
                "blocks", "times", "extra", "start_at")
    )
    in_order = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    end = F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    taken = F.col("times") * F.col("size") + _words_selected(F.col("end"), block_words) - _words_selected(
        F.col("end") - F.col("size"), block_words
    )
    return (
        placed.withColumn("end", end)
        .join(shards, same_source & (F.col("shard") == F.col("of_shard")))
        .select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))
    )


def mixed_documents(docs: DataFrame, seed: int = 11, **options) -> DataFrame:
    """``docs`` as the mix takes them: whole documents, repeated or left out.

    A document of which the mix takes 1.4 times its words comes once or twice; which, is drawn
    from its id and ``seed`` with the odds 6 to 4, so sources keep their shares.  Documents
    without words have no part in a mix.
    """
    numbered = with_own_number(docs, "__number")
    taken = mix_sources(numbered.select(F.col("__number").alias("doc_id"), "text", "source"), seed=seed, **options)
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed + 2)), F.lit(1 << 20)) / float(1 << 20)
    times = F.floor(F.try_divide("taken", "size") + draw).cast("int")
    taken = taken.select(F.col("doc_id").alias("__number"), times.alias("__times")).where("__times > 0")
    copies = numbered.join(taken, "__number").withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__times"))))
    return copies.select(*docs.columns)
