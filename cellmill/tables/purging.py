"""Reclaim the storage used by retired loads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from cellmill.runtime.storage import folder_bytes
from cellmill.runtime.workspace import is_owned_folder, remove_owned_folder
from cellmill.tables.table import retired_folders


@dataclass(frozen=True)
class PurgeReport:
    """The directories a purge ``removed``, their size, and the retired ones ``left`` in place."""

    removed: list[str]
    freed_bytes: int
    left: list[str]


def purge_table(spark: SparkSession, path: str) -> PurgeReport:
    """Delete the retired directories that this process wrote for an existing or dropped table.

    They must no longer be in use by any reader. Attached and adopted directories are never retired.
    Directories from earlier processes are reported but must be deleted with external storage tools:
    the only evidence of their ownership is files under the table path, which are not trusted to
    authorize a deletion.
    """
    retired = retired_folders(spark, path)
    owned = [folder for folder in retired if is_owned_folder(folder)]
    freed_bytes = sum(folder_bytes(spark, folder) for folder in owned)
    for folder in owned:
        remove_owned_folder(spark, folder)
    return PurgeReport(
        owned, freed_bytes, [folder for folder in retired if folder not in owned]
    )
