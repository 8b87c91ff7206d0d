"""Sequence packing that mixes sources in their target proportions within every window.

Each source is a queue of tokens grouped into small packets, scheduled by deficit round-robin. In
each round a queue is credited with its share of a window (its quantum), sends as many whole packets
as its credit covers and carries the remainder over as its deficit. The resulting token stream is
split into windows, of which only the last may need padding.

After ``r`` rounds a queue has received ``r`` times its quantum, so a token's round can be computed
from its queue offset alone. Its output position is then a running total over the turns, ordered by
round and queue. Neither a source, however large, nor the list of sources is collected.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    expr,
    greatest,
    isnull,
    lit,
    rint,
    sort_array,
    spark_partition_id,
    struct,
)

from gridrisk.llm.byte_pairs import BytePairs
from gridrisk.llm.scratch import stored
from gridrisk.llm.words import (
    concat_aranges,
    packed,
    iter_chunk_slices,
    tidy,
    unpack_binary,
)
from gridrisk.operators.joins import lookup
from gridrisk.operators.ordering import (
    with_running_totals,
    cumulative_window,
    quantile_bucket,
    with_row_index,
)
from gridrisk.session import create_local_df

# Credit units per packet. Fixed-point arithmetic ensures that all tasks compute identical results.
CREDIT_SCALE = 1 << 20

QUEUED_SCHEMA = "doc_id BIGINT, source STRING, part INT, doc_tokens BIGINT, before BIGINT, ids BINARY"
TURNS_SCHEMA = (
    "doc_id BIGINT, source STRING, doc_tokens BIGINT, queue BIGINT, before BIGINT, "
    "round BIGINT, start BIGINT, length BIGINT, ids BINARY"
)
PIECES_SCHEMA = (
    "doc_id BIGINT, source STRING, start BIGINT, length BIGINT, doc_tokens BIGINT, "
    "sequence_id BIGINT, offset BIGINT, ids BINARY"
)


def split_into_turns(
    quanta: np.ndarray, queue_offsets: np.ndarray, sizes: np.ndarray, packet: int
) -> tuple:
    """Split documents at turn boundaries and return each piece's document index, start and round.

    The input arrays hold, per document, its queue's credit per round, its token offset in that
    queue and its token count. All outputs are zero-based.
    """
    n_packets = (queue_offsets + sizes - 1) // packet - queue_offsets // packet + 1
    doc_idx = np.repeat(np.arange(len(sizes)), n_packets)
    packet_idx = concat_aranges(n_packets)
    token_offsets = np.maximum(
        (queue_offsets[doc_idx] // packet + packet_idx) * packet, queue_offsets[doc_idx]
    )
    rounds = ((token_offsets // packet + 1) * CREDIT_SCALE - 1) // quanta[doc_idx]
    is_piece_start = (packet_idx == 0) | (np.diff(rounds, prepend=0) != 0)
    return (
        doc_idx[is_piece_start],
        (token_offsets - queue_offsets[doc_idx])[is_piece_start],
        rounds[is_piece_start],
    )


def _tokenize_and_enqueue(docs: DataFrame, tokenizer: BytePairs) -> DataFrame:
    """Tokenize each document and record its partition-local queue offset in ``before``."""

    @tidy
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, tokens_by_source = None, Counter()
        for batch in batches:
            encode = encode or tokenizer.encoder()
            for rows in map(batch.__getitem__, iter_chunk_slices(batch["text"])):
                ids = encode(rows["text"])
                sizes = np.diff(unpack_binary(ids, tokenizer.dtype)[1])
                queue_offsets = []
                for source, size in zip(
                    rows["source"].to_pylist(), sizes.tolist(), strict=True
                ):
                    queue_offsets.append(tokens_by_source[source])
                    tokens_by_source[source] += size
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "source": rows["source"],
                        "part": rows["part"],
                        "doc_tokens": sizes,
                        "before": queue_offsets,
                        "ids": ids,
                    }
                )

    return docs.withColumn("part", spark_partition_id()).mapInArrow(
        tokenize, QUEUED_SCHEMA
    )


def _schedule_queues(
    queued: DataFrame, shares: dict[str, float], window: int, packet: int
) -> DataFrame:
    """Add each document's ``queue``, its ``quantum`` and the global queue offset (``before``)."""
    # Build a join key that is non-null even when the source is null.
    queued = queued.withColumn("name", expr("nvl('+' || source, '')"))
    partition_stats = queued.groupBy("name", "source", "part")
    partition_stats = partition_stats.agg(
        F.sum("doc_tokens").alias("tokens"), count("*").alias("n")
    )
    partition_offset = F.sum("tokens").over(cumulative_window(["name"], "part")) - col(
        "tokens"
    )
    partition_stats = stored(partition_stats.withColumn("earlier", partition_offset))

    explicit_shares = [
        (source, rank, float(share))
        for rank, (source, share) in enumerate(shares.items())
    ]
    explicit_shares = create_local_df(
        queued.sparkSession, explicit_shares, "source STRING, rank INT, share DOUBLE"
    )
    queues = partition_stats.groupBy("name", "source")
    queues = queues.agg(
        expr("sum(tokens) tokens"), expr("sum(n) n"), expr("count(*) runs")
    )
    queues = queues.join(broadcast(explicit_shares), "source", "left")
    n_stats_rows, unassigned_tokens = queues.selectExpr(
        "sum(runs)", "sum(IF(share IS NULL, tokens, 0))"
    ).first()
    default_share = (
        lit(max(1.0 - sum(shares.values()), 0.0))
        * col("tokens")
        / (unassigned_tokens or 1)
    )
    quantum = rint(
        coalesce("share", default_share) * window / packet * CREDIT_SCALE
    ).cast("long")
    sort_keys = asc_nulls_last("rank"), isnull("source"), desc("n"), "name"
    queues = with_row_index(queues, *sort_keys).select(
        "name",
        col("position").alias("queue"),
        greatest(quantum, lit(1)).alias("quantum"),
    )

    partition_stats = stored(
        partition_stats.select("name", "part", "earlier").join(queues, "name")
    )
    scheduled = lookup(
        queued,
        partition_stats,
        ["name", "part"],
        ["before"],
        "inner",
        n_stats_rows or 0,
    )
    return scheduled.selectExpr(
        "doc_id",
        "source",
        "doc_tokens",
        "queue",
        "quantum",
        "earlier + before AS before",
        "ids",
    )


def _turn_bucket(scheduled: DataFrame, window: int, packet: int) -> Column:
    """Return balanced range buckets over ``round`` and ``queue``, without reading token ids."""
    (max_queue,) = scheduled.selectExpr("nvl(max(queue), 0)").first()
    start_expr = f"before + pmod(xxhash64(queue, before), least(doc_tokens, {window}))"
    sample_expr = (
        f"explode(sequence({start_expr}, before + doc_tokens - 1, {window})) AS token"
    )
    sample = scheduled.selectExpr("queue", "quantum", sample_expr).selectExpr(
        "queue", f"((token DIV {packet} + 1) * {CREDIT_SCALE} - 1) DIV quantum AS round"
    )
    return quantile_bucket(sample, f"round + queue / {max_queue + 1}")


def pack_mixture(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    shares: Mapping[str, float] | None = None,
    window: int = 2048,
    packet: int = 16,
    added_tokens: bool = True,
) -> DataFrame:
    """Split documents into pieces and assign each a position in a window of mixed sources.

    Returns one row per piece: ``doc_id``, ``source``, ``start`` (token offset in the document),
    ``length``, ``doc_tokens``, ``sequence_id`` (zero-based), ``offset`` within that sequence, and
    ``ids`` as little-endian 32-bit integers. Every token belongs to exactly one piece.

    ``shares`` maps sources to their fraction of the tokens. Unlisted sources split the remainder in
    proportion to their sizes, so by default every window matches the corpus distribution. When a
    queue is exhausted, the others keep their relative proportions. Each source, including null, has
    its own queue. A larger ``packet`` gives longer pieces but a less accurate mixture per window. A
    source whose share of a window is less than one packet reaches that share over several windows.

    Every document ends with ``end_id``, so a null or empty text yields one token. Duplicate rows
    are packed separately, and each queue preserves input order. If there is no ``source`` column,
    all rows have a null source. See ``BytePairs.read`` for ``added_tokens``.
    """
    shares = dict(shares or {})
    if min(shares.values(), default=1) <= 0 or sum(shares.values()) > 1 + 1e-9:
        raise ValueError("shares must be positive and add up to at most 1")
    source_expr = "source" if "source" in docs.columns else "NULL"
    docs = docs.selectExpr(
        "bigint(doc_id) AS doc_id", f"string({source_expr}) AS source", "text"
    )
    tokenizer = BytePairs.read(docs.sparkSession, tokenizer_file, end_id, added_tokens)
    scheduled = _schedule_queues(
        stored(_tokenize_and_enqueue(docs, tokenizer)), shares, window, packet
    )
    dtype = tokenizer.dtype
    passthrough_cols = ("doc_id", "source", "doc_tokens", "queue", "before")

    @tidy
    def split_at_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in map(batch.__getitem__, iter_chunk_slices(batch["ids"])):
                ids, row_offsets = unpack_binary(rows["ids"].cast(pa.binary()), dtype)
                doc_idx, starts, rounds = split_into_turns(
                    rows["quantum"].to_numpy(),
                    rows["before"].to_numpy(),
                    np.diff(row_offsets),
                    packet,
                )
                piece_offsets = np.append(row_offsets[doc_idx] + starts, len(ids))
                yield pa.record_batch(
                    {
                        **{name: rows[name].take(doc_idx) for name in passthrough_cols},
                        "round": rounds,
                        "start": starts,
                        "length": np.diff(piece_offsets),
                        "ids": packed(ids, piece_offsets),
                    }
                )

    @tidy
    def split_at_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in map(batch.__getitem__, iter_chunk_slices(batch["ids"])):
                ids, row_offsets = unpack_binary(rows["ids"].cast(pa.binary()), dtype)
                turn_starts = rows["position"].to_numpy()
                n_windows = (
                    (turn_starts + np.diff(row_offsets) - 1) // window
                    - turn_starts // window
                    + 1
                )
                turn_idx = np.repeat(np.arange(len(rows)), n_windows)
                turn_starts = np.repeat(turn_starts, n_windows)
                positions = np.maximum(
                    (turn_starts // window + concat_aranges(n_windows)) * window,
                    turn_starts,
                )
                piece_offsets = np.append(
                    row_offsets[turn_idx] + positions - turn_starts, len(ids)
                )
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"].take(turn_idx),
                        "source": rows["source"].take(turn_idx),
                        "start": rows["start"].to_numpy()[turn_idx]
                        + positions
                        - turn_starts,
                        "length": np.diff(piece_offsets),
                        "doc_tokens": rows["doc_tokens"].take(turn_idx),
                        "sequence_id": positions // window,
                        "offset": positions % window,
                        "ids": packed(ids.astype("<u4"), piece_offsets),
                    }
                )

    turns = with_running_totals(
        scheduled.mapInArrow(split_at_turns, TURNS_SCHEMA),
        ["round", "queue", "before"],
        ["length"],
        bucket=_turn_bucket(scheduled, window, packet),
    )
    return turns.selectExpr(
        "doc_id",
        "source",
        "doc_tokens",
        "start",
        "length_so_far - length AS position",
        "ids",
    ).mapInArrow(split_at_windows, PIECES_SCHEMA)


def assemble_windows(pieces: DataFrame) -> DataFrame:
    """Return one row per window with ``sequence_id``, ``n_tokens`` and packed ``input_ids``.

    ``cu_seqlens``, ``doc_ids`` and ``doc_starts`` describe the window's pieces. The last window may
    be shorter than the others.
    """
    piece = struct("offset", "length", "doc_id", "start", "ids")
    windows = pieces.repartition("sequence_id").groupBy("sequence_id")
    sorted_pieces = sort_array(collect_list(piece))
    windows = windows.agg(F.sum("length").alias("n"), sorted_pieces.alias("p"))
    # Only string arrays can be concatenated in one step. The casts preserve the underlying bytes.
    ids = concat_ws("", col("p.ids").cast("array<string>")).cast("binary")
    return windows.select(
        "sequence_id",
        col("n").alias("n_tokens"),
        ids.alias("input_ids"),
        array_append("p.offset", col("n")).cast("array<int>").alias("cu_seqlens"),
        col("p.doc_id").alias("doc_ids"),
        col("p.start").alias("doc_starts"),
    )
