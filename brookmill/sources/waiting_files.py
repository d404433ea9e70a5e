"""Backlog tracking for file streams: count the rows in files that have not been processed yet."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brookmill.storage import Location


class FileBacklogTracker:
    """Compares the input files of ``read_table()`` with the file source log in the query's checkpoint.

    A pending file's rows are counted once, when it is first seen. Files processed before then are never opened.
    """

    def __init__(self, read_table: Callable[[], DataFrame], checkpoint: Location):
        self._table = read_table
        self._source_log = checkpoint / "sources" / "0"
        self._read_up_to = -1
        self._taken: set[str] = set()
        self._rows: dict[str, int] = {}

    def __call__(self, source_progress: Mapping) -> int:
        self._follow_log(source_progress["endOffset"]["logOffset"])
        df = self._table()
        pending_files = {
            _uri_to_path(uri): uri
            for uri in df.inputFiles()
            if _uri_to_path(uri) not in self._taken
        }
        # Filter by file name so that Spark prunes the other files during listing.
        new_file_names = {
            uri.rpartition("/")[2]
            for path, uri in pending_files.items()
            if path not in self._rows
        }
        if new_file_names:
            counts = (
                df.filter(F.col("_metadata.file_name").isin(new_file_names))
                .groupBy("_metadata.file_path")
                .count()
            )
            self._rows |= {
                _uri_to_path(uri): row_count for uri, row_count in counts.collect()
            }
        self._rows = {path: self._rows.get(path, 0) for path in pending_files}
        return sum(self._rows.values())

    def _follow_log(self, log_offset: int) -> None:
        """Mark the files in the source log up to and including ``log_offset`` as processed.

        Entry n lists the files of source batch n. A compacted entry also includes all earlier batches.
        """
        entries = {
            int(name.split(".")[0]): name
            for name in self._source_log.child_names()
            if name[0].isdigit()
        }
        for offset in sorted(
            (offset for offset in entries if self._read_up_to < offset <= log_offset),
            reverse=True,
        ):
            _, *lines = (self._source_log / entries[offset]).read_bytes().splitlines()
            self._taken.update(_uri_to_path(json.loads(line)["path"]) for line in lines)
            if entries[offset].endswith(".compact"):
                break
        self._read_up_to = log_offset


def _uri_to_path(uri: str) -> str:
    return unquote(urlsplit(uri).path)
