"""Crash-safe commit protocol for swapping a table's directories with new versions.

New directories are staged and then committed with a marker file. The rest of the swap only renames
directories, so whichever process opens the table next can roll it forward::

    _exchanges/open/<id>/new/         staged directories waiting to be moved in
    _exchanges/open/<id>/old/         replaced directories that were moved out
    _exchanges/open/<id>/committed    commit marker; without it, the swap is ignored
    _exchanges/done/<id>/             a completed swap, with a backup of the directories it replaced

Nothing is ever deleted: configure a retention policy for ``_exchanges/done``. The file system must
support atomic directory renames, and there must be only one writer at a time.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from reelworks.sources import files


@dataclass(frozen=True)
class FolderSwapper:
    """Manages journaled swaps of the directories under ``location``.

    The ``midway`` hook receives a directory's name after the old version is moved out, before the new one is moved in.
    """

    spark: SparkSession
    location: str
    midway: Callable[[str], None] | None = None

    @contextmanager
    def begin(self) -> Iterator[str]:
        """Yield a staging path. On success, the directories written under it replace those of the same name."""
        self.finish()
        swap_dir = f"{self.location}/_exchanges/open/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        yield f"{swap_dir}/new"
        files.touch(self.spark, f"{swap_dir}/committed")
        self.finish()

    def finish(self) -> None:
        """Roll forward every committed swap, resuming from where it stopped."""
        spark = self.spark
        journal_dir = f"{self.location}/_exchanges"
        for swap_id in files.list_folder(spark, f"{journal_dir}/open"):
            if files.exists(spark, f"{journal_dir}/open/{swap_id}/committed"):
                self._move_folders(f"{journal_dir}/open/{swap_id}")
                files.make_folder(spark, f"{journal_dir}/done")
                files.move(
                    spark,
                    f"{journal_dir}/open/{swap_id}",
                    f"{journal_dir}/done/{swap_id}",
                )

    def _move_folders(self, swap_dir: str) -> None:
        existing_names = set(files.list_folder(self.spark, self.location))
        files.make_folder(self.spark, f"{swap_dir}/old")
        for name in files.list_folder(self.spark, f"{swap_dir}/new"):
            if name in existing_names:
                files.move(
                    self.spark, f"{self.location}/{name}", f"{swap_dir}/old/{name}"
                )
            if self.midway:
                self.midway(name)
            files.move(self.spark, f"{swap_dir}/new/{name}", f"{self.location}/{name}")
