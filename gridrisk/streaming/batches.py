"""Apply micro-batches to stored tables with exactly-once semantics."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr, lit

from gridrisk.functions.dates import build_date_range_filter
from gridrisk.functions.sql import matches_any_key
from gridrisk.sources import files
from gridrisk.sources.outputs import VERSION_COLUMN, Table
from gridrisk.workspace import briefly_materialized

# Compact a ledger partition once appends have spread it over more than this many folders.
FOLDERS_PER_PARTITION = 4


def follow(
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    checkpoint_name: str,
    every: str | None = None,
) -> None:
    """Run ``apply_batch`` on each micro-batch, resuming from the checkpoint in ``out_dir``.

    Returns once all files available at startup are processed. If ``every`` is a trigger interval
    such as ``5 minutes``, keeps polling for new files instead.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(apply_batch)
        .trigger(**trigger)
    )
    query = writer.start(
        checkpointLocation=files.join(out_dir, "offsets", checkpoint_name)
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def is_batch_pending(table: Table, batch_id: int) -> bool:
    """Return whether a batch has yet to be committed to a table.

    Spark replays an interrupted batch on restart. Each table commits the ``batch`` property
    atomically with its rows, so a replay skips the tables that were already updated.
    """
    return table.properties.get("batch", -1) < batch_id


def get_affected_partitions(table: Table, df: DataFrame) -> list[tuple]:
    """Return the table partitions that the rows of ``df`` belong to."""
    return sorted(
        map(tuple, df.selectExpr(*table.layout.values()).distinct().collect())
    )


def _read_latest_version(table: Table) -> DataFrame:
    return table.scan().filter(col(VERSION_COLUMN) == table.newest)


def count_with_repeats(
    arrivals: DataFrame,
    identity: Sequence[str],
    batch_id: int,
    ledger: Table,
    totals: Table,
    by: Sequence[str],
    figures: Mapping[str, tuple[str, str]],
) -> None:
    """Aggregate a batch into ``totals``, flagging duplicates so metrics can count them only once.

    ``arrivals`` has one row per distinct key in the batch. The deduplication key, ``identity``,
    starts with a date column, so only the ``ledger`` entries for the batch's dates are read. Rows
    are appended to the ledger with ``is_new``, true if no earlier batch contained the key, and are
    aggregated from there. ``figures`` maps each metric to a mergeable aggregate function, such as
    sum or max, and the SQL expression to aggregate. Regardless of history size, a batch reads only
    a few folders per affected ledger partition.
    """
    if not ledger.exists:
        ledger.append(arrivals.withColumn("is_new", lit(True)), batch=batch_id)
    elif is_batch_pending(ledger, batch_id):
        with briefly_materialized(arrivals) as batch_df:
            days = [day for (day,) in batch_df.select(identity[0]).distinct().collect()]
            ledger_df = ledger.read(get_affected_partitions(ledger, batch_df)).filter(
                build_date_range_filter(identity[0], days)
            )
            seen_keys_df = ledger_df.filter("is_new").selectExpr(
                *identity, "false AS is_new"
            )
            flagged_df = batch_df.join(seen_keys_df, list(identity), "left").fillna(
                True, ["is_new"]
            )
            ledger.append(flagged_df, batch=batch_id)
    if is_batch_pending(totals, batch_id):
        entries_df = _read_latest_version(ledger)
        increments_df = entries_df.selectExpr(
            *by, *(f"{sql} AS {name}" for name, (_, sql) in figures.items())
        )
        agg_exprs = (
            expr(f"{agg_func}({name}) AS {name}")
            for name, (agg_func, _) in figures.items()
        )
        totals.write(
            totals.read().unionByName(increments_df).groupBy(*by).agg(*agg_exprs),
            batch=batch_id,
        )
    if ledger.version > FOLDERS_PER_PARTITION:
        compact(ledger, FOLDERS_PER_PARTITION)


def compact(table: Table, max_folders: int = 1) -> Table:
    """Compact the partitions in the last append that span more than ``max_folders`` folders."""
    partition_cols = list(table.layout)
    affected_df = table.scan().filter(
        matches_any_key(
            partition_cols, get_affected_partitions(table, _read_latest_version(table))
        )
    )
    folder_counts_df = affected_df.groupBy(partition_cols).agg(
        count_distinct(VERSION_COLUMN).alias("folders")
    )
    fragmented_partitions = (
        folder_counts_df.filter(col("folders") > max_folders)
        .select(partition_cols)
        .collect()
    )
    return (
        table.replace_partitions(table.read(fragmented_partitions))
        if fragmented_partitions
        else table
    )
