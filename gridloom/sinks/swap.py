"""Replace a job's output folders as a unit, so that a failed job leaves all previous outputs intact.

Spark's overwrite mode deletes a table before writing the new one, and does not coordinate across tables. Here all
outputs are written to a staging folder, committed with an empty marker file, and then renamed into place. If a job is
interrupted between renames, the next job that replaces any of its outputs completes the commit.

Nothing is deleted: previous outputs are archived in `superseded/`. If there are none, the new outputs are written
directly to their final paths, which avoids the copy that a rename requires on an object store.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from gridloom.session import run_concurrently
from gridloom.storage import (
    StagingFolder,
    claim_output_path,
    exists,
    find,
    make_folder,
    create_marker,
    move,
)

_COMMITTED = "_COMMITTED"
_HOLDS = "_holds-"

# Writes one output to the given folder, which is either missing or empty.
WriteFn = Callable[[str], None]


def replace_outputs(
    spark: SparkSession,
    folder: str,
    outputs: Mapping[str, WriteFn],
    root: str | None = None,
) -> None:
    """Write the named `outputs` concurrently under `folder`, replacing those of a previous run.

    Previous outputs move to `superseded/` under `root`, which defaults to `folder`. Paths with files not written by
    this library are rejected before anything is written. Two jobs must not replace the same output concurrently.
    """
    archive_root = f"{root or folder}/superseded"
    output_paths = [claim_output_path(spark, folder, name) for name in outputs]
    for marker in find(spark, folder, f"{StagingFolder.pattern}/{_COMMITTED}"):
        committed_dir = marker.removesuffix(f"/{_COMMITTED}")
        if any(exists(spark, f"{committed_dir}/{_HOLDS}{name}") for name in outputs):
            _promote_staged_outputs(spark, committed_dir, folder, archive_root)

    if not any(find(spark, path, "*") for path in output_paths):
        _write_all(spark, folder, outputs)
        return

    staging = StagingFolder(spark, folder)
    try:
        _write_all(spark, staging.path, outputs)
    except Exception:
        staging.remove()
        raise
    for marker in (*(_HOLDS + name for name in outputs), _COMMITTED):
        create_marker(spark, f"{staging.path}/{marker}")
    _promote_staged_outputs(spark, staging.path, folder, archive_root)
    staging.remove()


def _write_all(
    spark: SparkSession, folder: str, outputs: Mapping[str, WriteFn]
) -> None:
    run_concurrently(spark, lambda name: outputs[name](f"{folder}/{name}"), outputs)


def _promote_staged_outputs(
    spark: SparkSession, staged: str, folder: str, shelves: str
) -> None:
    """Move the committed outputs still in `staged` to `folder`, archiving existing ones under `shelves`. Idempotent."""
    archive_dir = f"{shelves}/{staged.rpartition('-')[2]}"
    for marker in find(spark, staged, f"{_HOLDS}*"):
        name = marker.rpartition("/")[2].removeprefix(_HOLDS)
        if not exists(spark, f"{staged}/{name}"):
            continue
        if exists(spark, f"{folder}/{name}"):
            make_folder(spark, archive_dir)
            move(spark, f"{folder}/{name}", f"{archive_dir}/{name}")
        move(spark, f"{staged}/{name}", f"{folder}/{name}")
