"""Replace a dataset, or some of its partitions, without overwriting any files.

Each version of a dataset has its own directory, and the latest complete version is the current one.
A patch stages new partitions in ``new``. Once all are written they are swapped into the version, and
the replaced ones move to the patch's ``old``. A failed job loses no data, and this module never
deletes a directory.
"""

import re
import secrets

from pyspark.sql import SparkSession

from taxloom.sources import files

_VERSION_PATTERN = re.compile(r"edition-(\d{8})-[0-9a-f]+$")
_PATCH_PATTERN = re.compile(r"patch-[0-9a-f]+$")
_COMPLETE_MARKER = "_complete"
_STARTED_MARKER_SUFFIX = ".begun"


def new_version_path(root: str, current_version: str | None) -> str:
    """Return a unique path under ``root`` for the next version, so retries never reuse a directory."""
    match = _VERSION_PATTERN.search(current_version or "")
    return (
        f"{root}/edition-{int(match[1]) + 1 if match else 1:08d}-{secrets.token_hex(4)}"
    )


def new_patch_path(root: str) -> str:
    return f"{root}/patch-{secrets.token_hex(8)}"


def mark_complete(spark: SparkSession, version_path: str) -> None:
    files.touch(spark, f"{version_path}/{_COMPLETE_MARKER}")


def apply_patch(spark: SparkSession, patch_path: str, version_path: str) -> None:
    """Swap a fully written patch's partitions into a version, or resume an interrupted swap."""
    files.touch(spark, patch_path + _STARTED_MARKER_SUFFIX)
    for partition in list_partitions(spark, f"{patch_path}/new"):
        if files.exists(spark, f"{version_path}/{partition}"):
            files.move(
                spark, f"{version_path}/{partition}", f"{patch_path}/old/{partition}"
            )
        files.move(
            spark, f"{patch_path}/new/{partition}", f"{version_path}/{partition}"
        )
    files.move(
        spark, patch_path + _STARTED_MARKER_SUFFIX, f"{patch_path}/{_COMPLETE_MARKER}"
    )


def list_interrupted_patches(spark: SparkSession, root: str) -> list[str]:
    markers = [
        name
        for name in files.list_folder(spark, root)
        if name.endswith(_STARTED_MARKER_SUFFIX)
    ]
    return [
        f"{root}/{marker.removesuffix(_STARTED_MARKER_SUFFIX)}" for marker in markers
    ]


def list_partitions(spark: SparkSession, folder: str) -> list[str]:
    return [name for name in files.list_folder(spark, folder) if "=" in name]


def get_current_version(spark: SparkSession, root: str) -> str | None:
    """Return the path of the latest complete version, or None if there is none."""
    for version_path in reversed(list_versions(spark, root)):
        if files.exists(spark, f"{version_path}/{_COMPLETE_MARKER}"):
            return version_path
    return None


def list_versions(spark: SparkSession, root: str) -> list[str]:
    """Return the paths of all versions, including incomplete ones, oldest first."""
    return [
        f"{root}/{name}"
        for name in files.list_folder(spark, root)
        if _VERSION_PATTERN.match(name)
    ]


def list_patches(spark: SparkSession, root: str) -> list[str]:
    return [
        f"{root}/{name}"
        for name in files.list_folder(spark, root)
        if _PATCH_PATTERN.match(name)
    ]
