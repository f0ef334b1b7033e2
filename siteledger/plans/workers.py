"""Distribute the library so that Python workers on any cluster can import it."""

import io
import threading
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from siteledger.plans.scratch import create_scratch_folder
from siteledger.sources.files import to_qualified_uri, write_bytes

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_distribution_lock = threading.Lock()
_distributed_app_ids: set[str] = set()


def distribute_library(spark: SparkSession) -> None:
    """Zip the library and distribute it to the executors, once per Spark application.

    Does nothing if the library was imported from an archive, since ``--py-files`` has already
    distributed it.
    """
    sc = spark.sparkContext
    with _distribution_lock:
        if sc.applicationId in _distributed_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        zip_path = f"{create_scratch_folder(spark, 'code')}/{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
        write_bytes(spark, zip_path, buffer.getvalue())
        sc.addPyFile(to_qualified_uri(spark, zip_path))
        _distributed_app_ids.add(sc.applicationId)
