"""Distribute the library's code to Python workers on the executors."""

import io
import zipfile
from importlib import resources
from threading import Lock

from pyspark.sql import SparkSession

from tillworks.sources.folders import Folder
from tillworks.sources.scratch import get_checkpoint_folder

CODE_ARCHIVE_NAME = "tillworks-code.zip"
_ship_code_lock = Lock()


def ship_code(spark: SparkSession) -> None:
    """Distribute the package once via the shared checkpoint directory, so executors do not need it installed."""
    with _ship_code_lock:
        if not any(
            path.endswith(CODE_ARCHIVE_NAME) for path in spark.sparkContext.listFiles
        ):
            folder = Folder(spark, get_checkpoint_folder(spark))
            folder.write_bytes(CODE_ARCHIVE_NAME, _zip_package())
            spark.sparkContext.addPyFile((folder / CODE_ARCHIVE_NAME).path)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        stack = [("tillworks", resources.files("tillworks"))]
        while stack:
            name, entry = stack.pop()
            if entry.is_dir():
                stack += [(f"{name}/{child.name}", child) for child in entry.iterdir()]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()
