"""Distribute the package so that executors can import it."""

import io
import zipfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tallyline.storage import create_scratch_folder, write_file


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, whether or not it is installed there."""
    _ship_once(spark.sparkContext)


@cache
def _ship_once(context: SparkContext) -> None:
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        # The package was imported from an archive, which spark-submit has already distributed.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = create_scratch_folder(SparkSession.active(), "code", outlive_block=True)
    write_file(
        SparkSession.active(), f"{folder}/tallyline-modules.zip", buffer.getvalue()
    )
    context.addPyFile(f"{folder}/tallyline-modules.zip")
