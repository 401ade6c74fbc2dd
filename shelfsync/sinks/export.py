"""Export the catalog as plain files partitioned by store, for consumers that cannot read the dataset format.

Each export goes to a new numbered folder, `TARGET/export-000002/store_id=shopee/...`. The highest-numbered complete
export is the current one, so it supersedes the previous export without deleting files that readers may be using.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from shelfsync.schemas import PRODUCT_COLUMNS, PRODUCT_SCHEMA
from shelfsync.storage import Location

# Formats that distinguish nulls from empty strings and round-trip any text losslessly.
EXPORT_FORMATS = ("parquet", "orc", "json")

# Written last to mark the export as complete. Contains the format name.
_COMPLETION_MARKER = "_FORMAT"


def _list_export_numbers(export_root: Location) -> list[int]:
    return [
        int(match[1])
        for name in export_root.names()
        if (match := re.fullmatch(r"export-(\d+)", name))
    ]


def _export_folder(export_root: Location, number: int) -> Location:
    return export_root / f"export-{number:06d}"


def write_export(products: DataFrame, target: str, file_format: str = "parquet") -> str:
    """Write `products` to a new export folder under `target` and return its URI."""
    if file_format not in EXPORT_FORMATS:
        raise ValueError(
            f"Unknown export format {file_format!r}; choose one of {', '.join(EXPORT_FORMATS)}."
        )
    export_root = Location(products.sparkSession, target)
    folder = _export_folder(
        export_root, max(_list_export_numbers(export_root), default=0) + 1
    )
    products.select(*PRODUCT_COLUMNS).write.format(file_format).partitionBy(
        "store_id"
    ).save(folder.uri)
    (folder / _COMPLETION_MARKER).write_text(file_format)
    return folder.uri


def read_export(spark: SparkSession, target: str) -> DataFrame:
    """Read the latest complete export under `target`."""
    export_root = Location(spark, target)
    for number in sorted(_list_export_numbers(export_root), reverse=True):
        folder = _export_folder(export_root, number)
        if (folder / _COMPLETION_MARKER).exists():
            reader = spark.read.format(
                (folder / _COMPLETION_MARKER).read_text()
            ).schema(PRODUCT_SCHEMA)
            return reader.load(folder.uri).select(*PRODUCT_COLUMNS)
    raise FileNotFoundError(f"There is no finished export in {target}.")
