"""Fault injection for crashing a job at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from ridewait.sources.folders import FileSystem


@contextmanager
def crash_before_moving_to(path_substring: str) -> Iterator[None]:
    """Inject and expect a failure just before a path containing ``path_substring`` is committed."""
    original_move = FileSystem.move

    def move_or_fail(fs: FileSystem, source: str, target: str) -> None:
        if path_substring in target:
            raise OSError("crash made up for the test")
        original_move(fs, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="crash made up"
    ):
        patch.setattr(FileSystem, "move", move_or_fail)
        yield
