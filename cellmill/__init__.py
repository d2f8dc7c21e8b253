"""Load irregular delimited text into sparse, versioned wide-column tables with Spark."""

import sys

from pyspark import cloudpickle

from cellmill.errors import (
    BadRecordError,
    CellmillError,
    IntegrityError,
    OptionsError,
    TableError,
)
from cellmill.model import ColumnSpec, Family
from cellmill.operators.regions import Regions
from cellmill.options import ImportOptions, ReadOptions
from cellmill.plans.importing import ImportReport, run_import
from cellmill.sources.blocks import from_blocks
from cellmill.sources.files import read_lines, read_records
from cellmill.sources.frames import from_source
from cellmill.tables.bulk import BulkOutput, read_bulk, write_bulk
from cellmill.tables.purging import PurgeReport, purge_table
from cellmill.tables.table import (
    CellTable,
    adopt_table,
    create_table,
    drop_table,
    retired_folders,
)
from cellmill.tables.transfer import copy_table, export_table, put_rows, restore_table

# Pickle by value so the few helpers that run in Python workers are serialized with their tasks
# and the package doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "BadRecordError",
    "BulkOutput",
    "CellTable",
    "CellmillError",
    "ColumnSpec",
    "Family",
    "ImportOptions",
    "ImportReport",
    "IntegrityError",
    "OptionsError",
    "PurgeReport",
    "ReadOptions",
    "Regions",
    "TableError",
    "adopt_table",
    "copy_table",
    "create_table",
    "drop_table",
    "export_table",
    "from_blocks",
    "from_source",
    "purge_table",
    "put_rows",
    "read_bulk",
    "read_lines",
    "read_records",
    "restore_table",
    "retired_folders",
    "run_import",
    "write_bulk",
]
