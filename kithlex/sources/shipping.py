"""Distribute this package to the Python workers of executors that do not have it installed."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import kithlex
from kithlex.sources.paths import SharedPath
from kithlex.sources.scratch import scratch_path

_distributed_app_ids: set[str] = set()


def distribute_package(spark: SparkSession) -> None:
    """Zip the package sources into scratch space and ship them to all executors, once per application.

    Skipped if the package was imported from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    package_dir = Path(kithlex.__file__).parent
    if sc.applicationId in _distributed_app_ids or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    zip_path = SharedPath(spark, f"{scratch_path(spark, 'library')}.zip")
    zip_path.write_bytes(zip_buffer.getvalue())
    sc.addPyFile(str(zip_path))
    _distributed_app_ids.add(sc.applicationId)
