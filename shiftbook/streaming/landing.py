"""Streaming ingestion of files as they arrive in the landing folder.

The stream carries only each new file's path and modification time. The batch loader then reads the
contents in parallel splits, so streaming and batch loads produce the same store and can be mixed.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftbook.operators.files import FILE_SUFFIX
from shiftbook.operators.lookups import Lookups
from shiftbook.plans.loading import load_landing_folder
from shiftbook.settings import DEFAULT_SITE, Site
from shiftbook.sources.filesystem import escape_glob
from shiftbook.sources.landing import LandingFolder
from shiftbook.sources.metadata import collect_bounded
from shiftbook.sources.store import Store
from shiftbook.streaming.jobs import create_file_stream_reader, start_foreach_batch

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def watch_landing_folder(
    landing: LandingFolder,
    store: Store,
    clock: Callable[[], datetime],
    lookups: Lookups | None = None,
    site: Site = DEFAULT_SITE,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start loading files as they arrive, oldest first. `clock` supplies each batch's load time.

    Each micro-batch loads all pending files up to its latest modification time. Spark may split
    files with equal timestamps across batches and never reports empty or hidden files; the cutoff
    ensures they all get the same `file_seq` as in a single load. If `lookups` is omitted, each
    batch reloads the lookups from the store.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        [(max_modified_at,)] = collect_bounded(
            batch_df.agg(F.max("modificationTime").alias("newest"))
        )
        if max_modified_at:
            load_landing_folder(
                landing, store, clock(), lookups, site, up_to=max_modified_at
            )

    file_stream = (
        create_file_stream_reader(store.spark, files_per_batch)
        .option("pathGlobFilter", f"*{FILE_SUFFIX}")
        .load(escape_glob(landing.path), "binaryFile", _BINARY_FILE_SCHEMA)
        .select("path", "modificationTime")
    )
    return start_foreach_batch(
        file_stream, load_batch, f"{store.root}/landing_progress", every
    )


def ingest_incremental(
    landing: LandingFolder,
    store: Store,
    loaded_at: datetime,
    lookups: Lookups | None = None,
    site: Site = DEFAULT_SITE,
    files_per_batch: int | None = None,
) -> None:
    """Load pending files in batches and stop. A final load picks up trailing empty or hidden files."""
    query = watch_landing_folder(
        landing, store, lambda: loaded_at, lookups, site, files_per_batch
    )
    query.awaitTermination()
    load_landing_folder(landing, store, loaded_at, lookups, site)
