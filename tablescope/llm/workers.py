"""Large objects that a Python worker keeps from task to task, and gives up when no task needs them."""

from __future__ import annotations

import gc
import threading
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager

import pyarrow as pa

#: Seconds without a task after which a worker gives up what it keeps.
IDLE_SECONDS = 3.0


class Kept[K: Hashable, V]:
    """One object for each worker process, built by ``make`` from a key.

    Spark hands a worker that has finished one job to the next, so whatever the worker keeps would take
    memory from all later jobs.  Here a task that ends starts a clock, and the next task stops it.

    An instance belongs into a module and is reached through a function of that module, since it
    cannot travel to a task.
    """

    def __init__(self, make: Callable[[K], V], idle: float = IDLE_SECONDS) -> None:
        self.make, self.idle = make, idle
        self.lock = threading.Lock()
        self.held: dict[K, V] = {}
        self.tasks = 0
        self.clock: threading.Timer | None = None

    @contextmanager
    def using(self, key: K) -> Iterator[V]:
        """The object of ``key``, which stays at least until the block ends."""
        with self.lock:
            self.tasks += 1
            if self.clock:
                self.clock.cancel()
            if key not in self.held:
                self.held = {key: self.make(key)}
            value = self.held[key]
        try:
            yield value
        finally:
            with self.lock:
                self.tasks -= 1
                self.clock = threading.Timer(self.idle, self.release)
                self.clock.daemon = True
                self.clock.start()

    def release(self) -> None:
        """Give up the object and return its memory, unless a task uses it."""
        with self.lock:
            if self.tasks:
                return
            self.held = {}
        gc.collect()
        pa.default_memory_pool().release_unused()
