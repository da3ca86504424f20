"""Score texts by their bits per byte under a context-mixing model.

A context-mixing compressor normally processes a single stream bit by bit. This module distributes that work:

1. Training texts are split into events (a byte plus its context), which are counted across the corpus.
2. The event count table is the model's state and can be any size. The bit counters are exact sums over it. A context
   shared by many distinct events is *hot*, and its sums are broadcast. An event's *shard key* (the `home` column) is
   its shortest non-hot context, so a task holding complete shards can compute all the remaining counters locally.
3. The gated weights and the adaptive map are trained online (predict, then update) on shuffled streams of complete
   shards, using enough streams to keep each one short. The parameters are then averaged across streams.
4. Scoring does not update the model, so a text's score is independent of other rows and of the partitioning. Each
   distinct event's cost is computed in its shard. Costs of the most frequent events are broadcast; the rest are joined.

Texts are normalised before modelling: A-Z is lowercased, words are joined by single spaces, and an end marker is added.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meancross.llm.frames import (
    filter_most_frequent,
    text_or_empty,
    unique_column_name,
    with_arrow_columns,
)
from meancross.llm.hashing import ABSENT, HashTable
from meancross.llm.mixer import MAX_ORDER, ORDER_SHIFT, Counters, Mixer, pack_ngrams
from meancross.llm.texts import group_into_lists, blocks, lengths_to_offsets, words
from meancross.scratch import materialize
from meancross.session import get_shuffle_partitions

ORDERS = (1, 2, 3, 4, 5)
EVENTS_PER_STREAM = 1 << 19
# A context is hot if this many shards of its size would not fit in one stream.
HOMES_PER_STREAM = 32
BROADCAST_EVENTS = 1 << 20
END_MARK = "\n"
EVENTS_PER_TALLY = 1 << 21
EVENTS_PER_LOOKUP = 1 << 13
EVENTS_PER_UPDATE = 256
CELLS_PER_PAGE = 1 << 15
# Costs are fixed-point integers at this scale, so sums do not depend on aggregation order.
UNITS_PER_BIT = 1 << 24


@dataclass(frozen=True)
class ContextModel:
    """Context `orders`, materialized `events` (event, n), hot-context counters (`crowded`) and mixer parameters."""

    orders: tuple[int, ...]
    events: DataFrame
    crowded: Broadcast
    streams: int
    parameters: np.ndarray | None


def fit_context_model(
    docs: DataFrame,
    orders: tuple[int, ...] = ORDERS,
    *,
    events_per_stream: int = EVENTS_PER_STREAM,
    text: str = "text",
) -> ContextModel:
    """Fit a model on every byte of every text. Nulls are treated as empty, and duplicate rows each count.

    The model has one predictor per context length in `orders`. Each context is counted separately, regardless of
    corpus size. Empty input produces a model that assigns 8 bits to every byte.
    """
    if not orders or list(orders) != sorted(
        set(orders).intersection(range(MAX_ORDER + 1))
    ):
        raise ValueError(f"orders must ascend within 0 to {MAX_ORDER}, got {orders}")
    if events_per_stream < HOMES_PER_STREAM:
        raise ValueError(
            f"events_per_stream must be at least {HOMES_PER_STREAM}, got {events_per_stream}"
        )
    partial_counts = docs.select(text_or_empty(text)).mapInArrow(
        lambda batches: _count_partition_events(batches, max(orders)),
        "event long, n long",
    )
    events = materialize(partial_counts.groupBy("event").agg(F.sum("n").alias("n")))
    num_streams = max(1, math.ceil(events.count() / events_per_stream))
    hot_counters = docs.sparkSession.sparkContext.broadcast(
        _build_hot_counters(events, orders, events_per_stream // HOMES_PER_STREAM)
    )
    partitioned = _with_shard_keys(events, hot_counters).repartitionById(
        num_streams, F.pmod(F.hash("home"), F.lit(num_streams))
    )
    shuffled = partitioned.drop("home").sortWithinPartitions(F.xxhash64("event"))
    return ContextModel(
        orders, events, hot_counters, num_streams, _learn_online(shuffled, hot_counters)
    )


def score_texts(
    docs: DataFrame,
    model: ContextModel,
    text: str = "text",
    broadcast_events: int = BROADCAST_EVENTS,
    keep_text: bool = True,
) -> DataFrame:
    """Add `total_bits` (the cost of the full text, including its end marker) and `bits_per_byte`.

    Null, empty and whitespace-only texts are scored as just the end marker. Identical texts get identical scores
    regardless of `broadcast_events`, and empty input returns no rows. Intermediate rows are materialized, so set
    `keep_text=False` to save space if the text column is no longer needed.
    """
    frequent_costs = _compute_event_costs(
        filter_most_frequent(model.events, broadcast_events), model
    ).toArrow()
    index = HashTable.of(
        frequent_costs["event"].to_numpy().view(np.uint64),
        np.arange(len(frequent_costs)),
    )
    cost_lookup = docs.sparkSession.sparkContext.broadcast(
        (index, np.append(frequent_costs["cost"].to_numpy(), 0))
    )
    max_order = max(model.orders)

    def look_up_costs(texts: pa.Array) -> list[pa.Array]:
        (events, lengths), (event_index, costs) = (
            text_events(texts, max_order),
            cost_lookup.value,
        )
        cost_indices = event_index.get(events.view(np.uint64))
        offsets = lengths_to_offsets(lengths)
        misses = np.flatnonzero(cost_indices == ABSENT)
        rare_events = pa.ListArray.from_arrays(
            np.searchsorted(misses, offsets), events[misses]
        )
        # Lookup misses index the zero sentinel at the end of `costs`.
        fields = [
            lengths,
            np.add.reduceat(costs[cost_indices], offsets[:-1]),
            rare_events,
        ]
        return [pa.StructArray.from_arrays(fields, ["length", "cost", "rare"])]

    row_id_col, lookup_col, rare_cost_col = (
        unique_column_name(docs, name)
        for name in ("row_no", "common_events", "rare_events")
    )
    with_costs = with_arrow_columns(
        docs,
        [text],
        f"{lookup_col} struct<length: long, cost: long, rare: array<long>>",
        look_up_costs,
    )
    projected = with_costs if keep_text else with_costs.drop(text)
    with_ids = materialize(
        projected.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    rare_events = with_ids.select(
        row_id_col, F.explode(F.col(lookup_col)["rare"]).alias("event")
    )
    event_costs = _compute_event_costs(rare_events.select("event").distinct(), model)
    rare_costs = (
        rare_events.join(event_costs.hint("merge"), "event")
        .groupBy(row_id_col)
        .agg(F.sum("cost").alias(rare_cost_col))
    )
    total_bits = (
        F.col(lookup_col)["cost"] + F.zeroifnull(rare_cost_col)
    ) / UNITS_PER_BIT
    scores = {
        "total_bits": total_bits,
        "bits_per_byte": total_bits / F.col(lookup_col)["length"],
    }
    return (
        with_ids.join(rare_costs, row_id_col, "left")
        .withColumns(scores)
        .drop(row_id_col, lookup_col, rare_cost_col)
    )


def text_events(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised texts' concatenated events and the count per text. End markers left-pad each text."""
    tokens, row_indices = words(texts)
    normalised = pc.binary_join(
        group_into_lists(tokens.cast(pa.string()), row_indices, len(texts)), " "
    )
    lengths = pc.binary_length(normalised).to_numpy().astype(np.int64) + 1
    padded = (
        END_MARK * 7 + (END_MARK * 8).join(normalised.to_pylist()) + END_MARK
    ).encode()
    byte_windows = np.ndarray(len(padded) - 7, ">i8", padded, strides=1)
    padding_indices = (np.cumsum(lengths + 7)[:-1, None] - np.arange(1, 8)).ravel()
    return (
        np.delete(byte_windows & (1 << 8 * (order + 1)) - 1, padding_indices),
        lengths,
    )


def _build_hot_counters(
    events: DataFrame, orders: tuple[int, ...], max_shard_size: int
) -> Counters:
    """Build counters for contexts with more than `max_shard_size` distinct events, excluding the highest order."""

    def pack_ngram(order: int) -> Column:
        return (
            F.col("event")
            .bitwiseAND((1 << 8 * (order + 1)) - 1)
            .bitwiseOR(order << ORDER_SHIFT)
        )

    ngrams = events.select(
        F.explode(F.array(*map(pack_ngram, orders[:-1])).cast("array<long>")).alias(
            "gram"
        ),
        "n",
    )
    ngrams = ngrams.withColumn("context", F.shiftright("gram", 8))
    hot_contexts = (
        ngrams.groupBy("context").count().filter(F.col("count") > max_shard_size)
    )
    counts = (
        ngrams.join(F.broadcast(hot_contexts), "context", "semi")
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return Counters.of(orders, counts["gram"].to_numpy(), counts["n"].to_numpy())


def _is_hot_context(ngrams: np.ndarray, hot_counters: Counters) -> np.ndarray:
    is_hot = pc.is_in(ngrams.ravel() >> 8, pc.unique(hot_counters.grams >> 8))
    return is_hot.to_numpy(zero_copy_only=False).reshape(ngrams.shape)


def _with_shard_keys(events: DataFrame, hot_counters: Broadcast) -> DataFrame:
    def add_shard_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ngrams = pack_ngrams(batch["event"].to_numpy(), hot_counters.value.orders)
            first_non_hot = _is_hot_context(ngrams, hot_counters.value).argmin(axis=0)
            yield batch.append_column(
                "home", pa.array(np.choose(first_non_hot, ngrams) >> 8)
            )

    return events.mapInArrow(add_shard_keys, "event long, n long, home long")


def _concat_event_counts(batches: list[pa.RecordBatch]) -> list[np.ndarray]:
    return [
        pa.chunked_array([batch[name] for batch in batches], pa.int64()).to_numpy()
        for name in ("event", "n")
    ]


def _build_shard_counters(
    events: np.ndarray, counts: np.ndarray, hot_counters: Counters
) -> Counters:
    """Build counters that are exact for any event in the shards whose training `events` are given."""
    ngrams = pack_ngrams(events, hot_counters.orders)
    is_local = ~_is_hot_context(ngrams, hot_counters)
    ngrams = np.append(hot_counters.grams, ngrams[is_local])
    counts = np.append(
        np.diff(hot_counters.totals), np.broadcast_to(counts, is_local.shape)[is_local]
    )
    return Counters.of(hot_counters.orders, ngrams, counts)


def _compute_event_costs(query_events: DataFrame, model: ContextModel) -> DataFrame:
    """Compute the `cost` of each query `event`. Tasks buffer their shards' training events and stream the queries."""
    hot_counters = model.crowded
    parameters = model.parameters

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        training_batches, mixer = [], None
        for batch in batches:
            query_start = len(batch) - batch["n"].null_count
            if query_start:
                training_batches.append(batch.slice(0, query_start))
            for start in range(query_start, len(batch), EVENTS_PER_LOOKUP):
                mixer = mixer or Mixer(
                    _build_shard_counters(
                        *_concat_event_counts(training_batches), hot_counters.value
                    ),
                    parameters,
                )
                events = batch["event"].slice(start, EVENTS_PER_LOOKUP)
                costs = np.rint(mixer.costs(events.to_numpy()) * UNITS_PER_BIT).astype(
                    np.int64
                )
                yield pa.record_batch({"event": events, "cost": costs})

    all_events = _with_shard_keys(
        model.events.unionByName(
            query_events.select("event"), allowMissingColumns=True
        ),
        hot_counters,
    )
    partitioned = all_events.repartition(
        max(model.streams, get_shuffle_partitions(query_events.sparkSession)), "home"
    ).drop("home")
    return partitioned.sortWithinPartitions(F.isnull("n")).mapInArrow(
        score_partition, "event long, cost long"
    )


def _count_partition_events(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Count a partition's events, pre-aggregating blocks within a fixed memory budget before the shuffle."""
    pending = []
    for block in blocks(batches, 0):
        events, counts = np.unique(
            text_events(block.column(0), order)[0], return_counts=True
        )
        pending.append(pa.record_batch({"event": events, "n": counts}))
        if sum(map(len, pending)) > EVENTS_PER_TALLY:
            pending = [_merged(pending)]
            if len(pending[0]) > EVENTS_PER_TALLY // 2:
                yield pending.pop()
    if pending:
        yield _merged(pending)


def _merged(partial_counts: list[pa.RecordBatch]) -> pa.RecordBatch:
    events, counts = (
        np.concatenate([batch[column] for batch in partial_counts])
        for column in ("event", "n")
    )
    sort_indices = np.argsort(events, kind="stable")
    group_starts = np.flatnonzero(np.diff(events[sort_indices], prepend=-1))
    return pa.record_batch(
        {
            "event": events[sort_indices[group_starts]],
            "n": np.add.reduceat(counts[sort_indices], group_starts),
        }
    )


def _learn_online(streams: DataFrame, hot_counters: Broadcast) -> np.ndarray | None:
    """Train for one pass per partition and return the weighted mean of the parameters, or None with no events."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        events, counts = _concat_event_counts(list(batches))
        mixer = Mixer(_build_shard_counters(events, counts, hot_counters.value))
        for start in range(0, len(events), EVENTS_PER_UPDATE):
            mixer.learn(
                events[start : start + EVENTS_PER_UPDATE],
                counts[start : start + EVENTS_PER_UPDATE],
            )
        return np.append(mixer.parameters, 1) * len(events)

    weighted_sum = _sum_partition_vectors(streams, train_partition).astype(np.float64)
    return weighted_sum[:-1] / weighted_sum[-1] if weighted_sum[-1] else None


def _sum_partition_vectors(
    rows: DataFrame, compute_vector: Callable[[Iterator[pa.RecordBatch]], np.ndarray]
) -> np.ndarray:
    """Sum one large vector per partition. Executors reduce the vectors in chunks, and only the sum is collected."""

    def emit_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = compute_vector(batches)
        for start in range(0, len(vector), CELLS_PER_PAGE):
            chunk = vector[start : start + CELLS_PER_PAGE].astype(np.float32)
            yield pa.record_batch({"start": [start], "page": [chunk.tobytes()]})

    def sum_chunks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffers = (chunk.as_buffer() for batch in batches for chunk in batch["page"])
        total = sum(
            np.frombuffer(buffer, np.float32).astype(np.float64) for buffer in buffers
        )
        yield pa.record_batch(
            {"start": [key[0]], "page": [total.astype(np.float32).tobytes()]}
        )

    schema = "start long, page binary"
    summed_chunks = (
        rows.mapInArrow(emit_chunks, schema)
        .groupBy("start")
        .applyInArrow(sum_chunks, schema)
        .collect()
    )
    return np.frombuffer(
        b"".join(chunk for _, chunk in sorted(summed_chunks)), np.float32
    )
