"""Replay a stored log through a streaming job in its original arrival order."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, lit, unix_seconds

from garoa.sources.tables import Table
from garoa.streaming.maintained import MaintainedTable
from garoa.streaming.runner import stream_files
from garoa.workspace import run_concurrently


def split_into_batches(
    log_df: DataFrame, arrival_column: str, num_batches: int
) -> list[DataFrame]:
    """Split a log into consecutive batches of similar size by ``arrival_column``, a non-null timestamp.

    Boundaries are aligned to the hour and derived from exact row counts, so the split is deterministic.
    """
    if num_batches < 2:
        return [log_df]
    epoch_hour = floor(unix_seconds(arrival_column) / 3600)
    hours, counts = zip(
        *sorted(log_df.groupBy(epoch_hour).count().collect()) or [(0, 0)]
    )
    running_totals = list(accumulate(counts))
    cutoffs = [
        hours[bisect_left(running_totals, running_totals[-1] * i / num_batches)]
        for i in range(1, num_batches)
    ]
    boundary_conditions = [
        lit(True),
        *[epoch_hour > cutoff for cutoff in cutoffs],
        lit(False),
    ]
    return [
        log_df.filter(after_start & ~after_end)
        for after_start, after_end in pairwise(boundary_conditions)
    ]


def replay(
    table: MaintainedTable,
    logs: Sequence[DataFrame],
    transform: Callable[..., DataFrame],
    arrival_column: str = "landed_at",
    num_batches: int = 3,
) -> DataFrame:
    """Backfill a new maintained table from historical logs and return its contents.

    Each log is appended to an inbox directory batch by batch. ``transform`` combines the inbox streams into the
    table's input stream. The query restarts from its checkpoint after each batch is written. Replaying the
    same logs again appends only the missing batches.
    """
    inboxes = [
        Table(table.spark, f"{table.folder}/inbox/{index}", compression="zstd")
        for index in range(len(logs))
    ]
    stream_df = transform(
        *[
            stream_files(table.spark, inbox.path, df.schema)
            for inbox, df in zip(inboxes, logs)
        ]
    )
    for batch_id, batch_dfs in enumerate(
        zip(*[split_into_batches(df, arrival_column, num_batches) for df in logs])
    ):
        run_concurrently(
            table.spark,
            *[
                partial(inbox.append_once, df, batch_id)
                for inbox, df in zip(inboxes, batch_dfs)
            ],
        )
        table.catch_up(stream_df)
    return table.read()
