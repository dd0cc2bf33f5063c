"""Fault injection helpers that simulate a crash after each of a job's writes."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from tallymart.storage.tables import Table


class StagedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def crash_after_write(number: int) -> Iterator[None]:
    """Raise ``StagedCrash`` right after table write ``number`` (1-based) inside the block."""
    write_counter = itertools.count(1)

    def with_failure(write: Callable[..., Table]) -> Callable[..., Table]:
        def write_and_fail(*args: object, **kwargs: object) -> Table:
            table = write(*args, **kwargs)
            if next(write_counter) == number:
                raise StagedCrash
            return table

        return write_and_fail

    with pytest.MonkeyPatch.context() as patch:
        for name in ("_insert", "_switch_to"):
            patch.setattr(Table, name, with_failure(getattr(Table, name)))
        yield


def run_with_injected_failures(job: Callable[[], object]) -> int:
    """Retry the job until it succeeds, crashing it one write later each time. Return the number of crashes."""
    for crash_count in itertools.count():
        try:
            with crash_after_write(crash_count + 1):
                job()
            return crash_count
        except (StagedCrash, StreamingQueryException) as error:
            assert StagedCrash.__name__ in f"{error!r} {error}"
