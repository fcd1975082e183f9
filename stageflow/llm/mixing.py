"""Mixing sources to target weights in blocks of equal size.

Sources get target sizes in words: a share of the total by weight, but at most
`max_repeats` times what the source holds, the excess going to the others by
weight. The total is then dealt out in blocks of `block_words` words by the
Sainte-Lague method: block after block to the source with the highest quotient
target / (2 * blocks so far + 1). Each source's blocks are dealt to its shards
the same way, by shard size, so every shard has a whole number to draw.

Within a shard, documents stand in an order set by the seed and their words form
one row of blocks. A quota above the number of blocks takes the whole shard that
many times; the rest is one run of blocks from the start of the row. The order is
random, so this is a random sample of whole documents, of which only the one at
the end of the run is cut short.

Null and empty texts have no words and take part with none. Documents without a
source form a source of their own, the last one. Repeated rows are separate
documents that stand next to each other. If there are no words at all, all
targets are zero; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stageflow.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Words of a shard: small enough to sort in one task, large enough for shares to come out even.
SHARD_WORDS = 20_000_000


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, max_repeats: float) -> DataFrame:
    """Add `target` to one row per source with its `source_size`.

    Weights repeat over the sources in code point order, null last. A source
    is full when its even share would exceed its limit; those with the least
    limit per weight fill up first, so one pass in that order finds them all.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    position = (F.row_number().over(in_order) - 1) % len(weights)
    limit = F.col("source_size") * max_repeats
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(from_here))
    return (sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), position + 1))
            .withColumn("limit", limit.cast("double"))
            .withColumn("total", F.sum("source_size").over(everything) * share)
            .withColumn("level", level)
            # The first source that its level does not fill sets it for all that follow; theirs would only be lower.
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything))
            .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
            .drop("weight", "limit", "total", "level"))


def apportion(parties: DataFrame, votes: str, seats: str, group: list[str], out: str) -> DataFrame:
    """Deal the whole number `seats` of each group to its parties by the highest quotients votes / (2k + 1).

    With n parties, the seats that a party surely gets and the most it can get
    differ from its even share by a few, at most n in sum; only the quotients in
    between are ranked, so the work does not grow with the number of seats.
    """
    all_votes = Window.partitionBy(*group)
    share = F.col(votes) / F.greatest(F.col("_votes"), F.lit(1e-300))
    low = F.greatest(F.floor(share * (F.col(seats) - F.col("_n") / 2) - 0.5), F.lit(0)).cast("long")
    high = F.ceil(share * (F.col(seats) + F.col("_n") / 2) + 0.5).cast("long")
    bounded = (parties.withColumn("_votes", F.sum(votes).over(all_votes)).withColumn("_n", F.count("*").over(all_votes))
               .withColumn("_low", low).withColumn("_high", high).withColumn("_party", F.monotonically_increasing_id())
               .withColumn("_open", F.col(seats) - F.sum("_low").over(all_votes)))
    keys = [c for c in parties.columns]
    by_quotient = Window.partitionBy(*group).orderBy((F.col(votes) / (2 * F.col("_k") + 1)).desc(), *[F.col(c).asc_nulls_last() for c in keys])
    return (bounded.withColumn("_k", F.explode(F.sequence("_low", "_high")))
            .withColumn("_won", (F.row_number().over(by_quotient) <= F.col("_open")) & (F.col(votes) > 0))
            .groupBy(*keys, "_low").agg(F.sum(F.col("_won").cast("long")).alias("_more"))
            .select(*keys, (F.col("_low") + F.col("_more")).alias(out)))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_repeats: int = 2,
                block_words: int = 16, seed: int = 7, shard_words: int = SHARD_WORDS) -> DataFrame:
    """What a mix of `share` times all words takes of each row of `docs`.

    Returns `doc_id`, `source`, `size` (words), `source_size`, `target` (of the
    source, in words), `repeats` (whole copies taken), `part` (words from the
    document's start that are taken once more) and `text_hash`.
    """
    sizes = stored(docs.select(F.col("doc_id").cast("long"), "source", F.xxhash64("text").alias("text_hash"),
                               F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
    # One row per source from here: names, sizes and targets.
    targets = stored(source_targets(sources, weights, share, max_repeats)
                     .withColumn("shards", F.ceil(F.greatest(F.col("source_size") / shard_words, F.col("source_docs") / 100_000, F.lit(1)))), "targets")
    same_source = lambda a, b: a["source"].eqNullSafe(b["source"])
    sharded = (sizes.join(targets, same_source(sizes, targets)).drop(targets["source"])
               .withColumn("shard", F.pmod(F.xxhash64("doc_id", "text_hash", F.lit(seed)), "shards")))
    shards = sharded.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    seats = apportion(targets.withColumn("all_blocks", F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long"))
                      .select("source", "target", "all_blocks"), "target", "all_blocks", [], "source_blocks")
    quotas = stored(apportion(shards.join(seats, same_source(shards, seats)).select(shards["source"], "shard", "shard_size", "source_blocks"),
                              "shard_size", "source_blocks", ["source"], "quota"), "quotas")
    n_blocks = F.ceil(F.col("shard_size") / block_words)
    quotas = quotas.select(F.col("source").alias("_source"), F.col("shard").alias("_shard"), n_blocks.alias("n_blocks"),
                           F.least("quota", n_blocks * max_repeats).alias("quota"))
    in_shard = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", "text_hash", F.lit(seed + 1)), "doc_id", "text_hash")
    placed = (sharded.withColumn("stop", F.sum("size").over(in_shard.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard"))))
    run = F.pmod("quota", F.greatest("n_blocks", F.lit(1))) * block_words
    part = F.least(F.greatest(run - (F.col("stop") - F.col("size")), F.lit(0)), "size")
    whole = F.floor(F.col("quota") / F.col("n_blocks")) + (part == F.col("size")).cast("long")
    return placed.select("doc_id", "source", "size", "source_size", "target",
                         F.when(F.col("size") > 0, whole).otherwise(0).alias("repeats"),
                         F.when(part < F.col("size"), part).otherwise(0).alias("part"), "text_hash")


def words_taken(repeats: str = "repeats", part: str = "part", size: str = "size") -> Column:
    """Words that the mix takes of a document, repeats counted."""
    return F.col(repeats) * F.col(size) + F.col(part)


def mixed_texts(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents that `mix` takes, with all their columns: a row for each whole copy, and one for the part from the start.

    Documents of which nothing is taken are left out. Rows are matched by
    `doc_id` and text, so texts without an id or with a shared one keep apart;
    repeated rows get what one of them gets each.
    """
    taken = (mix.withColumn("taken", words_taken()).filter("taken > 0").select("doc_id", "text_hash", "repeats", "part")
             .dropDuplicates(["doc_id", "text_hash"]))
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("own"))
    joined = rows.join(taken, F.col("doc.doc_id").eqNullSafe(taken["doc_id"]) & (F.col("own") == F.col("text_hash")))
    words = F.regexp_extract_all("doc.text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    part = F.when(F.col("part") > 0, F.array(F.array_join(F.slice(words, F.lit(1), F.col("part").cast("int")), ""))).otherwise(
        F.array().cast("array<string>"))
    copies = F.concat(F.array_repeat("doc.text", F.col("repeats").cast("int")), part)
    changed = joined.select("doc", F.explode(copies).alias("copy")).select(F.col("doc").withField("text", F.col("copy")).alias("doc")).select("doc.*")
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)
