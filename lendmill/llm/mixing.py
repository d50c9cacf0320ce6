"""Mix sources according to target weights, in blocks with a fixed word count.

Each source's documents are concatenated in a seeded order and split into blocks. Each output shard samples how many
of its slots go to each source. A source's slots are numbered across shards, and a per-epoch permutation maps that
number to a block index, so blocks are sampled without replacement within an epoch. Slots are then joined to blocks
on that index. Only sizes and ids are shuffled until the text is requested, and the sources stay in a DataFrame,
so there is no limit on their number or size.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from lendmill.llm import columns
from lendmill.llm.columns import integer_divide
from lendmill.llm.texts import locate_words, word_count
from lendmill.operators.joins import broadcast_if_small, join_lookup
from lendmill.operators.ordering import with_row_number, with_exclusive_prefix_sum
from lendmill.sources.workspace import Scratch, pin, pin_columnar

BLOCK_WORDS = 2_048
SHARD_BLOCKS = 65_536
MAX_EPOCHS = 3

_SHUFFLE_ROUNDS = 24
_INDICES_PER_ROW = 4_096


@dataclass(frozen=True)
class MixturePlan:
    """A sampling plan for a data mixture.

    ``sized`` has one row per document: ``doc_id``, ``source``, ``size``, ``source_size`` and ``target``.
    ``excerpts`` has one row per document excerpt in a slot: ``shard``, ``slot``, ``epoch``, ``block``, the
    excerpt's ``offset`` in the block, its ``start`` and ``stop`` word offsets in the document, and the document's
    ``size``. Both have ``row``, an id that is unique even across duplicate documents, and ``key``, the join key
    used to look up a document's text.
    """

    sized: DataFrame
    excerpts: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's sizes, target and sampled word count (``taken``), including repeats."""
        sampled_counts = self.excerpts.groupBy("row").agg(
            F.sum(col("stop") - col("start")).alias("taken")
        )
        usage = self.sized.join(sampled_counts, "row", "left").fillna(0, "taken")
        return usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self, documents: DataFrame) -> DataFrame:
        """Return one row per sampled document and epoch, with the text trimmed to the sampled words.

        Text is not shuffled if the plan is small enough to broadcast; otherwise it is shuffled once.
        """
        spans = columns.merged(collect_list(columns.span(col("start"), col("stop"))))
        samples = (
            self.excerpts.groupBy("key", "size", "row", "epoch")
            .agg(spans.alias("spans"))
            .drop("row", "epoch")
        )
        trimmed = col("document").withField("text", col("text"))
        return (
            _extract_excerpts(pin_columnar(samples), self._by_key(documents))
            .select(trimmed.alias("cut"))
            .select("cut.*")
        )

    def blocks(self, documents: DataFrame) -> DataFrame:
        """Return the mixture as text blocks with ``shard``, ``slot``, ``source``, ``n_words`` and ``text``.

        ``slot`` is the sort key within a shard. Documents in a block are separated by a blank line.
        """
        samples = self.excerpts.withColumn(
            "spans", array(columns.span(col("start"), col("stop")))
        )
        excerpts = _extract_excerpts(
            samples, self._by_key(documents.select("doc_id", "source", "text"))
        )
        sorted_texts = sort_array(collect_list(struct("offset", "text")))["text"]
        return excerpts.groupBy(
            "shard", "slot", col("document.source").alias("source")
        ).agg(
            F.sum(col("stop") - col("start")).alias("n_words"),
            array_join(sorted_texts, "\n\n").alias("text"),
        )

    def _by_key(self, documents: DataFrame) -> DataFrame:
        """Return one ``document`` per ``key``, deduplicating only the keys that have duplicates in the plan."""
        keyed_docs = documents.select(
            _key().alias("key"), struct("*").alias("document")
        )
        duplicate_keys = pin_columnar(
            self.sized.groupBy("key").count().filter(col("count") > 1).select("key")
        )
        if duplicate_keys.isEmpty():
            return keyed_docs
        duplicate_keys = broadcast_if_small(duplicate_keys)
        deduplicated = keyed_docs.join(
            duplicate_keys, "key", "left_semi"
        ).dropDuplicates(["key"])
        return keyed_docs.join(duplicate_keys, "key", "left_anti").unionByName(
            deduplicated
        )


def plan_mixture(
    documents: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    total_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> MixturePlan:
    """Plan a mixture with ``total_share`` times the word count of ``documents`` (``doc_id``, ``source``, ``text``).

    ``weights`` is either a mapping by source (missing sources get 0) or a list cycled over the sources in code
    point order. Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed by
    weight. Each source contributes its target, rounded to whole words. Only a source's last block in each epoch
    can be partial, and shards have about ``shard_blocks`` slots. The plan is deterministic for a given seed.

    Words are delimited by ASCII whitespace, and null text has none. Null is treated as its own source and sorts last.
    Every row counts as a document, including duplicates and rows with null ids.
    """
    with Scratch() as scratch:
        doc_sizes = documents.select(
            "doc_id",
            "source",
            _key().alias("key"),
            word_count(col("text")).alias("size"),
        )
        doc_sizes = scratch.pin(
            doc_sizes.withColumn("row", monotonically_increasing_id())
        )
        sources = _with_targets(
            _weighted_sources(doc_sizes, weights), total_share, max_epochs
        )
        lookup = sources.select(
            struct("source").alias("name"), "number", "source_size", "target"
        )
        sized = scratch.keep(
            join_lookup(
                doc_sizes.withColumn("name", struct("source")), lookup, "name"
            ).drop("name")
        )
        slots = _assign_slots(sources, block_words, shard_blocks, seed)
        block_start = col("block") * block_words - col("before")
        start = greatest(block_start, lit(0))
        stop = least(block_start + col("wanted"), col("size"))
        excerpts = slots.join(
            _pack_blocks(sized, block_words, seed), ["number", "block"]
        ).filter(start < stop)
        position_cols = (
            (start - block_start).alias("offset"),
            start.alias("start"),
            stop.alias("stop"),
        )
        excerpts = excerpts.select(
            "shard", "slot", "epoch", "block", "row", "key", "size", *position_cols
        )
        return MixturePlan(sized, scratch.keep(excerpts))


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``[0, size)`` determined by ``key``.

    Uses the swap-or-not shuffle: each round pairs up the values, and a hash decides whether each pair is
    swapped. It needs no lookup table and works for any size.
    """

    def swap_or_not(value: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_number), size) - value, size)
        return when(
            xxhash64(key, round_number, greatest(value, partner)) < 0, partner
        ).otherwise(value)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index.cast("bigint"), swap_or_not
    )


def _key() -> Column:
    return struct(
        "doc_id", xxhash64(isnull("source"), "source", "text").alias("content")
    )


def _weighted_sources(
    doc_sizes: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    """Return one row per ``source`` with its zero-based ``number``, ``source_size`` and ``weight``."""
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if min(values, default=-1) < 0:
        raise ValueError("weights must be given, and none may be negative")
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = with_row_number(
        totals, "number", [col("source").asc_nulls_last()], start=0
    )
    if not isinstance(weights, Mapping):
        return pin(
            sources.withColumn(
                "weight", lit([float(w) for w in values])[col("number") % len(values)]
            )
        )
    weight_rows = [(source, float(weight)) for source, weight in weights.items()]
    weights_df = doc_sizes.sparkSession.createDataFrame(
        weight_rows, "name string, weight double"
    )
    return pin(
        sources.join(weights_df, col("source").eqNullSafe(col("name")), "left")
        .drop("name")
        .fillna(0, "weight")
    )


def _with_targets(sources: DataFrame, total_share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: increase the words per unit of weight until no more sources hit their cap."""
    weight = col("weight")
    limit = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > limit
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, limit).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (total_share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", least(weight * words_per_weight, limit))
        words_per_weight = next_words_per_weight


def _pack_blocks(doc_sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return one row per non-empty document and ``block`` it overlaps; ``before`` is its word offset in the source."""
    non_empty = doc_sizes.filter(col("size") > 0).select("number", "row", "key", "size")
    offsets = with_exclusive_prefix_sum(
        non_empty, "before", "size", [xxhash64(lit(seed), "key"), "key"], ["number"]
    )
    first = col("before")
    last = col("before") + col("size") - 1
    return offsets.withColumn(
        "block",
        explode(
            sequence(
                integer_divide(first, block_words), integer_divide(last, block_words)
            )
        ),
    )


def _assign_slots(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign each ``slot`` of each ``shard`` a source ``number``, ``epoch``, ``block`` and word count (``wanted``)."""
    size, words = col("source_size"), col("words")
    n_blocks = integer_divide(size + block_words - 1, block_words)
    quota = integer_divide(words, size) * n_blocks + integer_divide(
        words % size + block_words - 1, block_words
    )
    targets = sources.select(
        "number", "source_size", F.round("target").cast("bigint").alias("words")
    )
    quotas = targets.withColumn("quota", when(words > 0, quota)).dropna()
    n_slots = quotas.agg(F.sum("quota")).first()[0] or 0
    n_shards = max(1, -(-n_slots // shard_blocks))
    # Draws beyond a source's quota are discarded, and any unfilled quota is distributed across shards by hash.
    fallback = quotas.select(
        "number", lit(None).cast("bigint").alias("shard"), col("quota").alias("count")
    )
    counts = join_lookup(
        _multinomial_counts(quotas, n_slots, n_shards, seed).unionByName(fallback),
        quotas,
        "number",
    )
    running_total = F.sum("count").over(
        Window.partitionBy("number").orderBy(col("shard").asc_nulls_last())
    )
    ranges = counts.withColumns(
        {
            "first": running_total - col("count"),
            "stop": least(running_total, col("quota")),
        }
    )
    index = col("index")
    epoch = integer_divide(index, n_blocks)
    step = index % n_blocks
    slot = xxhash64(lit(seed), "number", index)
    n_full = integer_divide(size, block_words)
    block = when(
        step < n_full, permute_index(step, n_full, xxhash64(lit(seed), "number", epoch))
    ).otherwise(step)
    return _explode_ranges(ranges).select(
        coalesce("shard", pmod(slot, n_shards)).alias("shard"),
        slot.alias("slot"),
        "number",
        epoch.alias("epoch"),
        block.alias("block"),
        least(words - epoch * size - step * block_words, lit(block_words)).alias(
            "wanted"
        ),
    )


def _multinomial_counts(
    quotas: DataFrame, n_slots: int, n_shards: int, seed: int
) -> DataFrame:
    """Sample a source for each slot in proportion to ``quota``; return the ``count`` per ``number`` and ``shard``."""
    quota_offsets = with_exclusive_prefix_sum(
        quotas.select("number", "quota"), "first", "quota", ["number"]
    )
    source_by_index = _explode_ranges(
        quota_offsets.withColumn("stop", col("first") + col("quota"))
    )
    index = pmod(xxhash64(lit(seed), "id"), max(n_slots, 1))
    draws = quotas.sparkSession.range(n_slots).select(
        (col("id") % n_shards).alias("shard"), index.alias("index")
    )
    return draws.join(source_by_index, "index").groupBy("number", "shard").count()


def _explode_ranges(ranges: DataFrame) -> DataFrame:
    """Explode each ``[first, stop)`` range into one row per ``index``, splitting long ranges across tasks first."""
    first, last = col("first"), col("stop") - 1
    chunks = ranges.filter(first <= last).withColumn(
        "first", explode(sequence(first, last, lit(_INDICES_PER_ROW)))
    )
    indexes = sequence(first, least(first + _INDICES_PER_ROW - 1, last))
    n_tasks = ranges.sparkSession.sparkContext.defaultParallelism
    # Hint a sort-merge join: Spark would estimate the size from the few pre-explode rows and broadcast the result.
    return (
        chunks.repartition(n_tasks)
        .withColumn("index", explode(indexes))
        .drop("first", "stop")
        .hint("merge")
    )


def _extract_excerpts(samples: DataFrame, keyed_docs: DataFrame) -> DataFrame:
    """Join rows of ``key``, ``size`` and ``spans`` to their ``document`` and add the spans' newline-joined ``text``.

    Word offsets are computed only for partially sampled documents.
    """
    text = col("document.text")
    is_whole = columns.total_span_length(col("spans")) == col("size")
    locate_args = when(~is_whole, text), when(
        is_whole, columns.empty_spans()
    ).otherwise(col("spans"))

    def extract_text(data: Column) -> Column:
        parts = transform(
            "located.spans",
            lambda span: data.substr(span["start"] + 1, span["stop"] - span["start"]),
        )
        return array_join(parts.cast("array<string>"), "\n")

    located = keyed_docs.join(broadcast_if_small(samples), "key").withColumn(
        "located", locate_words(*locate_args)
    )
    return located.withColumn(
        "text",
        when(is_whole, text).otherwise(columns.bind(text.cast("binary"), extract_text)),
    )
