"""Keep the current price table up to date from a folder in which price files keep landing.

Call :func:`take_in_files` as often as wanted, for instance from a scheduler.  A call reads
the files that are new or have changed since they were last seen, and merges their prices.
The table of files remembers path, size and time of change of each with what came of it, so
a complete file is read once, and one that was still being copied is read again when it is
complete.  Prices are written before that table: a call that fails in between is repeated
by the next one, and merging the same prices again changes nothing.

JSON files and workbooks may be copied into the folder in plain sight.  A delimited text
file has no mark of its end, so move it there under its final name when it is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricebook.operators.consolidate import STORED
from pricebook.operators.ingest import INCREMENTAL_FOLDER, ingest
from pricebook.plans.folder_loads import file_status
from pricebook.sinks.tables import VersionedTable
from pricebook.sources.drop_folder import read_drop_folder
from pricebook.streaming.incremental import StreamLayout, merge_into_state, newest_by_key

FILE_COLUMNS = ["path", "length", "modified"]


def seen_files(spark: SparkSession, out_root: str) -> DataFrame:
    """``path, length, modified, status`` of every file seen so far."""
    table = VersionedTable(spark, f"{out_root.rstrip('/')}/files")
    if table.current_path() is None:
        return spark.createDataFrame([], "path string, length bigint, modified timestamp_ntz, status string")
    return table.read()


def take_in_files(spark: SparkSession, root: str, out_root: str, stored: DataFrame, folder: str = INCREMENTAL_FOLDER) -> DataFrame:
    """Merge new and changed files of ``folder`` into the price table under ``out_root``.

    The table starts as ``stored``.  The newest date wins; on equal dates a file beats
    ``stored``, and of several files the highest price counts.  Returns the files that
    this call looked at, as :func:`seen_files`.
    """
    state = VersionedTable(spark, StreamLayout(out_root.rstrip("/")).state)
    if state.current_path() is None:
        state.write(newest_by_key(stored, STORED))
    seen = seen_files(spark, out_root)
    read = read_drop_folder(spark, root, folder, frozenset(map(tuple, seen.select(*FILE_COLUMNS).collect())))
    looked_at = read.files.select(*FILE_COLUMNS, file_status().alias("status"))
    if looked_at.isEmpty():
        return looked_at
    if not looked_at.where("status = 'read'").isEmpty():
        prices = ingest(read.rows, read.files.where("readable"), folder, "union").observations
        state.write(merge_into_state(state.read(), prices))
    unchanged = seen.join(looked_at, "path", "left_anti")
    VersionedTable(spark, f"{out_root.rstrip('/')}/files").write(unchanged.unionByName(looked_at))
    return looked_at
