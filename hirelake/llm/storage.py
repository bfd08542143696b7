"""Intermediate tables and files in the folder that a cluster shares."""

from __future__ import annotations

import re
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

# The folders that ``stored`` made, by the DataFrame that reads them.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor reaches.

    A local session without the setting gets a new temporary folder, as driver
    and tasks share one machine there; a cluster session without it fails.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor reaches")
        path = tempfile.mkdtemp(prefix="shared-")
        spark.conf.set("spark.checkpoint.dir", path)
    return path.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder that no other run uses; nothing is created yet."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, instead_of: DataFrame | None = None) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.

    Later plans start from the files, so that a lost executor costs no
    recomputation of what came before. ``instead_of`` is an earlier result of this
    function that nothing reads any more once ``df`` is written; it is deleted.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    result = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[result] = path
    if instead_of is not None:
        store, root = open_store(_written.pop(instead_of))
        store.delete_dir(root)
    return result


def for_python(df: DataFrame, rows: int = 1000) -> DataFrame:
    """``df``, with its session set to hand Python at most ``rows`` rows at once.

    Texts are long, and each batch is held in memory several times.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
    return df


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI or plain path, for use inside tasks."""
    uri = re.sub(r"^file:/+", "/", uri)
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


def publish_file(folder: str, name: str, write) -> str:
    """Write a file under a temporary name, then rename it to ``name``.

    Attempts of one task never see each other's half-written file, and the
    last one to finish leaves a whole file. ``write`` takes the open stream.
    """
    store, root = open_store(folder)
    store.create_dir(root, recursive=True)
    draft = f"{root}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        write(out)
    store.move(draft, f"{root}/{name}")
    return f"{folder}/{name}"
