"""Write a table of deliveries as files in a landing directory, as if uploaded by a sender."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, lit, octet_length

from cellmill.runtime.storage import as_uri, make_folder, get_arrow_file_system

# Landed files are named <source_id>_<ts>.<extension>; these patterns extract the id and timestamp.
LANDED_ID_PATTERN = r"^(-?\d+)_"
LANDED_TS_PATTERN = r"_(-?\d+)\."


def land_files(
    deliveries: DataFrame, folder: str, extension: Column | str = "dat"
) -> None:
    """Write each delivery's ``content``, unchanged, to a file named by ``source_id`` and ``ts``.

    Files are written on the executors and renamed into place once complete. Task retries are
    idempotent, so a stream can safely watch the directory during the write. Deliveries with null
    or empty content have no records and are skipped.
    """
    make_folder(deliveries.sparkSession, folder)
    uri = as_uri(deliveries.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = get_arrow_file_system(uri)
        file_system.create_dir(root)
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as file:
                    file.write(content.as_buffer())
                file_system.move(temp_path, f"{root}/{name}")
            yield batch.select(["name"])

    files = deliveries.filter(octet_length("content") > 0).select(
        format_string("%s_%s.%s", "source_id", "ts", lit(extension)).alias("name"),
        col("content").cast("binary"),
    )
    files.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()
