"""Mixing sources to target weights, in fixed-length blocks of words.

The documents of a source stand one after the other in a fixed pseudorandom order, cut into blocks of ``BLOCK_WORDS``
words. The mix is a row of slots, cut into shards. A pseudorandom permutation over all slots deals each source's slots
out to the shards: the counts of a shard are a multinomial draw, held to totals that meet the targets. Within its
source, a slot takes the block that the source's own permutation gives for the slot's number, so no
block comes a second time before all have come once. Blocks and slots then meet in one join on (source, block).

Everything is expressed in DataFrame functions; the text itself takes no part until ``mixed_documents`` cuts it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from parcelgrid.llm.storage import numbered, renamed, stored

BLOCK_WORDS = 256
#: Slots of an output shard.
SHARD_BLOCKS = 4096
#: Documents that are put in order together.
BUCKET_ROWS = 20_000
#: Slots that one row unfolds to.
RUN = 65_536
#: Such rows that a task unfolds on average.
TASK_RUNS = 2

WORD = r"[^\x20\x09-\x0D]+"
_ROUNDS = (11, 23, 37, 41)


def n_words(text: Column) -> Column:
    """Number of words (runs of anything but ASCII white space) in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def permuted(x: Column, n: Column, seed: Column) -> Column:
    """The place of ``x`` in a pseudorandom permutation of 0 .. n-1 that ``seed`` names.

    Rounds of modular additions permute a grid of at least n cells; places beyond n move on.
    """
    rows = F.ceil(F.sqrt(n)).cast("long")
    columns = F.ceil(n / rows).cast("long")

    def shifted(value: Column, by: Column, key: Column, most: Column) -> Column:
        return (value + F.pmod(F.xxhash64(by, key, seed), most)) % most

    def turn(cell: Column, key: Column) -> Column:
        row = shifted(cell["row"], cell["column"], key, rows)
        return F.struct(row.alias("row"), shifted(cell["column"], row, -key, columns).alias("column"))

    def step(at: Column, number: Column) -> Column:
        start = F.struct(F.floor(at / columns).cast("long").alias("row"), (at % columns).alias("column"))
        moved = F.aggregate(F.array(*[F.lit(k) for k in _ROUNDS]), start, turn, lambda c: c["row"] * columns + c["column"])
        return F.when((number > 1) & (at < n), at).otherwise(moved)

    return F.aggregate(F.sequence(F.lit(1), F.lit(24)), x.cast("long"), step)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """(source, size) of each document -> one row per source with its size and target in words.

    Sources in code point order, null last, take the weights in turn. Together they get ``share`` of all
    words. A target stops at ``most`` times its source's size; what it leaves goes to the others by weight.
    """
    table = F.array(*[F.lit(float(w)) for w in weights])
    everything, order = Window.partitionBy(F.lit(0)), Window.partitionBy(F.lit(0)).orderBy("_fill", "number")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("number", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())) - 1)
               .withColumn("_weight", F.element_at(table, (F.col("number") % len(weights) + 1).cast("int")))
               .withColumn("_cap", most * F.col("source_size")).withColumn("_fill", F.col("_cap") / F.col("_weight")))
    # Sources that reach their cap first come first; what is left is shared by the weights still open.
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
             / F.sum("_weight").over(after))
    return (sources.withColumn("_level", level)
            .withColumn("_level", F.max(F.when(F.col("_fill") > F.col("_level"), F.col("_level"))).over(everything))
            .select("source", "number", "source_size",
                    F.least("_cap", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_cap"))).alias("target")))


def placed_documents(docs: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Each document with its size, its source's size and target, and the place of its first word in its source.

    Columns: doc_id, source, text_hash, size, number (of the source), source_size, target, place.
    """
    sizes = stored(docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), n_words(F.col("text")).alias("size")), "sizes")
    buckets = max(1, math.ceil(sizes.count() / BUCKET_ROWS))
    rows = sizes.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "text_hash", F.lit(3)), F.lit(buckets)))
    sums = rows.groupBy("source", "_bucket").agg(F.sum("size").alias("_size"))
    first = F.sum("_size").over(Window.partitionBy("source").orderBy("_bucket")) - F.col("_size")
    sources = source_targets(sizes, weights, share, most)
    firsts = (sums.withColumn("_first", first).join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
              .select(F.col("source").alias("_source"), F.col("_bucket").alias("_of"), "_first", "number", "source_size", "target"))
    within = Window.partitionBy("source", "_bucket").orderBy(F.xxhash64("doc_id", "text_hash"), "doc_id", "text_hash", "size")
    placed = rows.withColumn("_within", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    return (placed.join(firsts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_of")))
            .select("doc_id", "source", "text_hash", "size", "number", "source_size", "target", (F.col("_first") + F.col("_within")).alias("place")))


def mix_slots(sources: DataFrame, seed: int) -> DataFrame:
    """(number, source_size, target) -> every slot of the mix: its shard and place there, source, block and round.

    ``round`` counts how often the source had been used up before.
    """
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS).cast("long")
    before = Window.partitionBy(F.lit(0)).orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (sources.where("source_size > 0").withColumn("_blocks", blocks)
              .withColumn("_slots", F.round(F.col("target") * F.col("_blocks") / F.col("source_size")).cast("long"))
              .withColumn("_before", F.coalesce(F.sum("_slots").over(before), F.lit(0)))
              .withColumn("_all", F.sum("_slots").over(Window.partitionBy(F.lit(0)))).where("_slots > 0"))
    runs = ranges.withColumn("_run", F.explode(F.expr(f"sequence(0L, (_slots - 1) div {RUN})")))
    # A number of partitions of our own: by their few bytes, Spark would put all runs into one task.
    runs = runs.repartition(math.ceil(runs.count() / TASK_RUNS) or 1, "number", "_run")
    slots = runs.withColumn("_slot", F.explode(F.expr(f"sequence(_run * {RUN}, least(_slots, (_run + 1) * {RUN}) - 1)")))
    return (slots.withColumn("_at", permuted(F.col("_before") + F.col("_slot"), F.col("_all"), F.lit(seed)))
            .select("number", permuted(F.col("_slot") % F.col("_blocks"), F.col("_blocks"), F.lit(seed + 1) + F.col("number")).alias("block"),
                    F.expr("_slot div _blocks").alias("round"),
                    F.expr(f"_at div {SHARD_BLOCKS}").alias("shard"), F.expr(f"_at % {SHARD_BLOCKS}").alias("slot")))


def mixed_pieces(placed: DataFrame, seed: int = 1) -> DataFrame:
    """The mix as pieces of documents: shard, slot, round, and the words [start, start + length) of a document."""
    sources = placed.groupBy("number").agg(F.first("source_size").alias("source_size"), F.first("target").alias("target"))
    blocks = (placed.where("size > 0")
              .withColumn("block", F.explode(F.expr(f"sequence(place div {BLOCK_WORDS}, (place + size - 1) div {BLOCK_WORDS})")))
              .withColumn("start", F.greatest(F.col("block") * BLOCK_WORDS - F.col("place"), F.lit(0)))
              .withColumn("length", F.least((F.col("block") + 1) * BLOCK_WORDS - F.col("place"), F.col("size")) - F.col("start")))
    # Spark takes the slots for as small as the few sources that they unfold from; they grow with the documents.
    return blocks.join(mix_slots(sources, seed).hint("merge"), ["number", "block"]).select(
        "shard", "slot", "round", "doc_id", "text_hash", "number", "place", "start", "length")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 1) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` has doc_id, text and source; other columns are ignored. One row per row: doc_id, size (words), source_size,
    target (both of its source), taken (words taken, repeats counted), shards (the output shards that take words of it,
    ascending; null for none). Null and empty texts have size 0 and give nothing;
    a null source is a source; repeated rows are documents of their own. The same rows give the same mix.
    """
    placed = stored(placed_documents(docs, weights, share, most), "placed")
    taken = mixed_pieces(placed, seed).groupBy("number", "place").agg(
        F.sum("length").alias("taken"), F.array_sort(F.collect_set("shard")).alias("shards"))
    return (placed.join(taken.hint("merge"), (placed["number"] == taken["number"]) & (placed["place"] == taken["place"])
                        & (placed["size"] > 0), "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "shards"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 1,
                    shard: str | None = None) -> DataFrame:
    """The mix as documents: the columns of ``docs``, ``text`` cut to the words taken.

    A document comes once for each round that takes words of it; taken whole, its text is unchanged. Rows that
    repeat a doc_id and text all take the same words. ``shard`` names a column to add: the output shard of each document,
    which is that of the first words taken. Written with ``partitionBy(shard)``, every folder holds a mix of all sources.
    """
    placed = stored(placed_documents(docs, weights, share, most), "placed")
    rounds = mixed_pieces(placed, seed).groupBy("number", "place", "round", "doc_id", "text_hash").agg(
        F.sum("length").alias("_taken"), F.min_by("shard", "start").alias("_shard"), F.array_sort(F.collect_list(F.struct("start", "length"))).alias("_pieces"))
    of_text = rounds.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.min(F.struct("number", "place")).alias("_first"),
        F.collect_list(F.struct("number", "place", "_taken", "_shard", "_pieces")).alias("_rounds"))
    of_text = of_text.withColumn("_rounds", F.filter("_rounds", lambda r: (r["number"] == F.col("_first.number")) & (r["place"] == F.col("_first.place"))))
    own, (doc_id, text) = numbered(docs, "doc_id", "text")
    rows = own.join(of_text.hint("merge"), F.col(doc_id).eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_hash"))).withColumn("_round", F.explode("_rounds"))
    words = F.regexp_extract_all(text, F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    # One array of words per row, bound to a name: an expression inside the inner function would split the text again for each piece.
    part = F.transform(F.array(words), lambda own: F.array_join(F.transform(
        "_round._pieces", lambda p: F.array_join(F.slice(own, (p["start"] + 1).cast("int"), p["length"].cast("int")), "")), ""))[0]
    whole = F.col("_round._taken") == n_words(F.col(text))
    mixed = rows.withColumn(text, F.when(whole, F.col(text)).otherwise(part))
    return renamed(mixed, docs, *([F.col("_round._shard").alias(shard)] if shard else []))
