"""Ship this package to the executors so that tasks can import it, regardless of how the application is launched."""

import io
from importlib import resources
from threading import Lock
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark.sql import SparkSession

from sponsorscope.storage import files
from sponsorscope.storage.scratch import application_scratch_path

_PACKAGE = "sponsorscope"
_shipped_app_ids: set[str] = set()
_shipping_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package source once per application to all executors, including those added later."""
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId not in _shipped_app_ids:
            path = f"{application_scratch_path(spark, _PACKAGE)}.zip"
            files.write_bytes(spark, path, _zip_package_source())
            sc.addPyFile(files.to_uri(spark, path))
            _shipped_app_ids.add(sc.applicationId)


def _zip_package_source() -> bytes:
    buffer = io.BytesIO()
    folders = [(_PACKAGE, resources.files(_PACKAGE))]
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, folder in folders:
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{name}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{name}/{entry.name}", entry.read_bytes())
    return buffer.getvalue()
