"""Atomically replace parts of a table: wherever a run fails, readers see either all the old parts or all the new.

New parts are staged under ``_staging``. Once they are complete and validated, a single marker file commits them. They
are then renamed into place one by one, and the parts they replace are kept under ``_retired``. If a run fails between
two renames, readers load the remaining parts from staging, and the next writer finishes moving them.

Appends to existing partitions follow the same protocol, one directory level down.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from tradequay.sources.folders import Folder

_STAGING = "_staging"
_RETIRED = "_retired"
_PARTS = "parts"
_COMMITTED_MARKER = "_COMMITTED"
_ADDING_MARKER = "_ADDING"


@contextmanager
def publishing(table: Folder) -> Iterator[Folder]:
    """Yield a staging folder whose entries replace those with the same names in ``table``, unless the block raises."""
    recover_pending_commit(table)
    attempt_dir = table / _STAGING / uuid.uuid4().hex
    try:
        yield attempt_dir / _PARTS
    except BaseException:
        attempt_dir.remove()
        raise
    attempt_dir.mark(_COMMITTED_MARKER)
    _promote_staged_parts(table, attempt_dir)
    attempt_dir.remove()


def mark_for_append(staged_partition: Folder) -> None:
    """Mark a staged partition to be appended to the existing partition instead of overwriting it."""
    staged_partition.mark(_ADDING_MARKER)


def get_append_base_paths(table: Folder, partition: Folder) -> list[Folder]:
    """Return the existing data paths that must be read along with ``partition`` if it is an append still in staging."""
    target_partition = table / partition.name
    if partition.path == target_partition.path or not _is_append_partition(partition):
        return []
    return [
        target_partition / name
        for name in set(_list_data_entries(target_partition)).difference(
            _list_data_entries(partition)
        )
    ]


def recover_pending_commit(table: Folder) -> None:
    """Finish promoting the parts committed by an interrupted run."""
    if attempt_dir := _find_pending_commit(table):
        _promote_staged_parts(table, attempt_dir)


def get_published_folders(table: Folder) -> list[Folder]:
    """Return the folders holding the table's current parts. On a name conflict, the first folder takes precedence."""
    attempt_dir = _find_pending_commit(table)
    return [attempt_dir / _PARTS, table] if attempt_dir else [table]


def _find_pending_commit(table: Folder) -> Folder | None:
    attempts = (table / _STAGING / name for name in (table / _STAGING).names())
    return next(
        (
            attempt
            for attempt in attempts
            if attempt.exists(_COMMITTED_MARKER) and (attempt / _PARTS).names()
        ),
        None,
    )


def _promote_staged_parts(table: Folder, attempt_dir: Folder) -> None:
    parts_dir = attempt_dir / _PARTS
    retired_dir = table / _RETIRED / attempt_dir.name
    names = parts_dir.names()
    append_names = {
        name
        for name in set(names).intersection(table.names())
        if _is_append_partition(parts_dir / name)
    }
    for name in append_names:
        _replace(
            _list_data_entries(parts_dir / name),
            parts_dir / name,
            table / name,
            retired_dir / name,
        )
        (table / name).ensure_marked()
        parts_dir.move(name, attempt_dir)
    _replace(
        [name for name in names if name not in append_names],
        parts_dir,
        table,
        retired_dir,
    )


def _replace(
    names: list[str], staging_dir: Folder, target_dir: Folder, retired_dir: Folder
) -> None:
    replaced_names = set(names).intersection(target_dir.names())
    if replaced_names:
        retired_dir.create()
    for name in names:
        if name in replaced_names:
            target_dir.move(name, retired_dir)
        staging_dir.move(name, target_dir)


def _is_append_partition(part: Folder) -> bool:
    return "=" in part.name and part.exists(_ADDING_MARKER)


def _list_data_entries(partition: Folder) -> list[str]:
    """List the partition's data files and folders, excluding markers and hidden files."""
    return [name for name in partition.names() if not name.startswith(("_", "."))]
