"""File system operations on single paths, using the same Hadoop client and configuration as Spark.

Only a run's own temporary directories are ever deleted. Existing output is replaced through Spark's overwrite mode.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    return "/".join([folder.rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape brackets, braces and wildcards so that Spark readers treat ``path`` literally."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def validate_path_segment(name: str) -> str:
    """Return ``name``, or raise if it is not a single path segment or would allow path traversal."""
    if name in ("", ".", "..") or "/" in name:
        raise ValueError(f"Not a plain file or folder name: {name!r}")
    return name


def _get_hadoop_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().newHadoopConf()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(_get_hadoop_conf(spark)), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with the scheme and working directory that Spark would use."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def require_outside_output(spark: SparkSession, path: str, output: str) -> None:
    """Raise if overwriting the directory ``output`` would also delete ``path``."""
    if join(qualify_path(spark, path), "").startswith(
        join(qualify_path(spark, output), "")
    ):
        raise ValueError(f"Writing to {output} would replace {path}")


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def get_size_and_mtime(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a file's size in bytes and modification time in milliseconds, which together identify its version."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    return status.getLen(), status.getModificationTime()


def read_first_bytes(spark: SparkSession, path: str, n_bytes: int) -> bytes:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(n_bytes))


def entries(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a small directory, or return an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob ``pattern``. Intended for small result sets."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, join(escape_glob(folder), pattern)
    )
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def get_hadoop_settings(spark: SparkSession, prefixes: Sequence[str]) -> dict[str, str]:
    """Return the session's Hadoop settings whose keys start with one of ``prefixes``."""
    hadoop_conf = _get_hadoop_conf(spark)
    # Serialize to JSON to fetch all values in a single JVM call.
    to_json = getattr(
        spark._jvm, "com.fasterxml.jackson.databind.ObjectMapper"
    )().writeValueAsString
    settings = {}
    for prefix in prefixes:
        properties = json.loads(to_json(hadoop_conf.getPropsWithPrefix(prefix)))
        settings.update({prefix + name: value for name, value in properties.items()})
    return settings


def make_mark(spark: SparkSession, path: str) -> None:
    """Atomically create an empty marker file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"Could not make {folder}")


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file within one file system, creating the target's parent directory but never overwriting a file."""
    file_system, source_path = _resolve_hadoop_path(spark, path)
    _, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"Could not move {path} to {target}")


def remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Use only for uniquely named directories that the caller created in this run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)
