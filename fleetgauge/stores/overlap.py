"""Writes that are staged concurrently and published in order.

Small writes are dominated by job planning, scheduling and commit overhead, and each consumer
micro-batch makes up to five of them. Only the rename that publishes each write has to run sequentially.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Written = TypeVar("Written")

_MAX_WRITERS = 8


class _WriteScope(NamedTuple):
    writers: ThreadPoolExecutor
    started: list[tuple[Future, Callable]]
    held_back: list[tuple[Future, Callable]]


_block: ContextVar[_WriteScope | None] = ContextVar("overlapping_writes", default=None)


@contextmanager
def overlapping_writes() -> Iterator[None]:
    """Stage the table appends made in this block concurrently, and publish them in submission order on exit.

    The appends are not visible inside the block. On failure, only the writes that precede it are
    published, leaving the tables in the same state as sequential writes would.
    """
    with ThreadPoolExecutor(_MAX_WRITERS, "writes") as executor:
        scope = _WriteScope(executor, [], [])
        token = _block.set(scope)
        try:
            yield
            scope.started.extend(scope.held_back)
        finally:
            _block.reset(token)
            for future, publish_fn in scope.started:
                publish_fn(future.result())


@contextmanager
def published_last() -> Iterator[None]:
    """Within ``overlapping_writes``, stage appends now but publish them only after all other writes succeed."""
    scope = _block.get()
    token = _block.set(scope._replace(started=scope.held_back))
    try:
        yield
    finally:
        _block.reset(token)


def stage_and_publish(
    spark: SparkSession,
    stage_fn: Callable[[], Written],
    publish_fn: Callable[[Written], None],
) -> None:
    """Stage and publish a write, either synchronously or as part of the enclosing ``overlapping_writes`` block."""
    scope = _block.get()
    if scope is None:
        publish_fn(stage_fn())
    else:
        # The thread inherits the job group, so stopping a stream also cancels its writes.
        scope.started.append(
            (
                scope.writers.submit(inheritable_thread_target(spark)(stage_fn)),
                publish_fn,
            )
        )
