"""Path utilities for any file system Spark is configured for: local, HDFS or an object store."""

import re
import uuid

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
_VERSION = re.compile("version-([1-9][0-9]*)")


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = hadoop_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, path = hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    file_system, path = hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    apache = spark._jvm.org.apache
    entries = apache.hadoop.fs.FileUtil.stat2Paths(file_system.listStatus(path))
    if not entries:
        return []
    # Fetch all entries as "{parent/a,parent/b}" in one Py4J call instead of three per entry.
    listing = apache.commons.lang3.ArrayUtils.toString(entries)[1:-1]
    parent = entries[0].toString().rpartition("/")[0]
    return sorted(f",{listing}".split(f",{parent}/")[1:])


def create_marker(spark: SparkSession, location: str, content: str) -> None:
    """Write a marker to a temporary file and rename it, so readers never see a partial write."""
    folder, _, name = location.rpartition("/")
    file_system, temp_path = hadoop_path(spark, f"{folder}/_{name}-{uuid.uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content.encode())
    finally:
        stream.close()
    if exists(spark, location) or not file_system.rename(
        temp_path, hadoop_path(spark, location)[1]
    ):
        raise FileExistsError(
            f"{location} can't be created; is another job using the folder?"
        )


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file into a string."""
    file_system, path = hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def resolve_output_path(spark: SparkSession, folder: str, replace: bool) -> str:
    """Return the output folder to write to, which must be empty or not exist yet.

    With ``replace``, return the next ``version-N`` subfolder. Previous versions are left intact,
    so a failed rerun loses no data and active readers aren't interrupted.
    """
    names = list_names(spark, folder)
    if not replace:
        if names:
            raise FileExistsError(f"{folder} is in use; choose a new folder")
        return folder
    for name in names:
        if not _VERSION.fullmatch(name):
            raise FileExistsError(
                f"{folder} holds {name}, which isn't an earlier version"
            )
    return f"{folder}/version-{max(_parse_versions(names), default=0) + 1}"


def get_current_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest complete version, or the folder itself if unversioned."""
    versions = _parse_versions(list_names(spark, folder))
    if not versions:
        return folder
    for version in sorted(versions, reverse=True):
        if exists(spark, f"{folder}/version-{version}/{SUCCESS_MARKER}"):
            return f"{folder}/version-{version}"
    raise FileNotFoundError(f"no version in {folder} is complete")


def _parse_versions(names: list[str]) -> list[int]:
    return [int(match[1]) for match in map(_VERSION.fullmatch, names) if match]
