"""Distribute this package to the Python workers, so it does not need to be installed on the executors."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from shelfsync.storage import SessionFolder, get_shared_folder

_ARCHIVE_NAME = "shelfsync-modules.zip"
_shipping_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and ship it to the executors, unless already shipped or run from a `--py-files` archive."""
    package_dir = Path(__file__).parent
    with _shipping_lock:
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
            for module in sorted(package_dir.rglob("*.py")):
                zip_file.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        archive = SessionFolder(spark, get_shared_folder(spark), "code") / _ARCHIVE_NAME
        archive.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(archive.qualified())
