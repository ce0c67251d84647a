"""Fault injection for simulating a job failure at commit time."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from ledgerlens.sources import filesystem


@contextmanager
def stopped_at_commit(number: int, *, after: bool = False) -> Iterator[None]:
    """Inject a failure just before (or ``after``) the nth commit and assert that the job raises."""
    create_file = filesystem.create_file
    commit_counter = iter(range(1, 1000))

    def commit_or_fail(*args) -> bool:
        current_commit = next(commit_counter)
        if current_commit < number:
            return create_file(*args)
        if after and current_commit == number:
            create_file(*args)
        raise OSError("simulated stop")

    with patch.object(filesystem, "create_file", commit_or_fail):
        with pytest.raises(Exception, match="simulated stop"):
            yield
