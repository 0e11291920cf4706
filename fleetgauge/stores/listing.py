"""File listing cache and background compaction for the stores of a running stream.

With two-second micro-batches a store gains 43,200 parts a day, and listing them soon takes longer than
the micro-batch itself. A running stream is the only writer to its stores, so it lists each one once and
then tracks its own writes. It also compacts small parts between micro-batches on a background thread.
All other callers, including the same job after a restart, list from storage and compact synchronously.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

Listing = TypeVar("Listing")

# Above this limit, the least recently used listing is evicted.
_MAX_CACHED_LISTINGS = 10_000

_active_maintenance: ContextVar["Upkeep | None"] = ContextVar("upkeep", default=None)


class Upkeep:
    """Cached listings and pending compactions for one run of a stream."""

    def __init__(self) -> None:
        self.listings: dict[str, object] = {}
        self.due: list[Callable[[], None]] = []
        self._worker = ThreadPoolExecutor(1, "merges")
        self._started: list[Future] = []

    @contextmanager
    def step(self) -> Iterator[None]:
        """Wrap a micro-batch, then submit the compactions it scheduled. A failed compaction fails the next batch."""
        self.wait(block=False)
        token = _active_maintenance.set(self)
        try:
            yield
        finally:
            _active_maintenance.reset(token)
        self._started += map(self._worker.submit, self.due)
        self.due.clear()

    def wait(self, block: bool = True) -> None:
        while self._started and (block or self._started[0].done()):
            self._started.pop(0).result()


def get_cached_listing(path: str, list_fn: Callable[[], Listing]) -> Listing:
    maintenance = _active_maintenance.get()
    if maintenance is None:
        return list_fn()
    listings = maintenance.listings
    listings[path] = listings.pop(path) if path in listings else list_fn()
    if len(listings) > _MAX_CACHED_LISTINGS:
        del listings[next(iter(listings))]
    return listings[path]


def schedule_compaction(compact_fn: Callable[[], None]) -> None:
    """Run ``compact_fn`` after the current micro-batch, or immediately if none is active."""
    maintenance = _active_maintenance.get()
    if maintenance is None:
        compact_fn()
    else:
        maintenance.due.append(compact_fn)
