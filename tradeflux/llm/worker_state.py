"""What a Python worker keeps from one task to the next.

Spark reuses its workers for all operators. Only what the latest one needs is kept, and
memory that was freed goes back to the system, so a worker doesn't grow over a pipeline's
stages.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Hashable

import pyarrow as pa

_kept: dict[Hashable, object] = {}


def _return_memory() -> None:
    """Allocators hold on to freed memory, which another stage's worker or the JVM may need."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
        if trim:
            trim(0)


def keep(key: Hashable, make: Callable[[], object]):
    """The object kept under ``key``; if there is none, ``make`` it and let go of all others."""
    if key not in _kept:
        _kept.clear()
        _return_memory()
        _kept[key] = make()
    return _kept[key]


def keep_nothing() -> None:
    """For operators that keep nothing: let go of what others have left."""
    _kept.clear()
    _return_memory()
