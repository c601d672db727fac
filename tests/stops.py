"""Fault injection helpers that simulate a cluster failure at a chosen point in a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest

from embergrid.sources.folders import Folder


@contextmanager
def stop_before_move(matches: Callable[[str], bool], skip: int = 0) -> Iterator[None]:
    """Allow `skip` file moves to matching targets, fail any further ones, and assert that the block raises."""
    original_move = Folder.move
    match_counter = count()

    def move_or_fail(folder: Folder, source: str, target: str) -> None:
        if matches(folder / target) and next(match_counter) >= skip:
            raise OSError("stopped for the test")
        original_move(folder, source, target)

    with patch.object(Folder, "move", move_or_fail), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


def commit_of(table: str = "") -> Callable[[str], bool]:
    """Return a predicate matching the move that commits a change to the table directory named `table`."""
    return lambda target: target.endswith(f"{table}/.pending")


def completion_of(table: str = "") -> Callable[[str], bool]:
    """Return a predicate matching the final move of a change to the table directory named `table`."""
    return lambda target: f"{table}/.applied/" in target


def get_visible_file_mtimes(directory: Path | str) -> dict[str, int]:
    """Return the modification times of non-hidden files under a directory, keyed by relative path."""
    root = Path(str(directory).removeprefix("file:"))
    relative_paths = (
        path.relative_to(root) for path in root.rglob("*") if path.is_file()
    )
    return {
        str(relative_path): (root / relative_path).stat().st_mtime_ns
        for relative_path in relative_paths
        if not any(part.startswith((".", "_")) for part in relative_path.parts)
    }
