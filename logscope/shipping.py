"""Make the library importable in Python workers, whether or not it is installed on executors."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from logscope import folders

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library's sources to current and future executors, once per SparkContext."""
    context = spark.sparkContext
    if context in _shipped_contexts:
        return
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    zip_path = f"{folders.create_work_folder(spark, 'code', releasable=False)}/logscope-sources.zip"
    folders.write_bytes(spark, zip_path, buffer.getvalue())
    context.addPyFile(zip_path)
    _shipped_contexts.add(context)
