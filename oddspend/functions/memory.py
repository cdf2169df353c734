"""Python worker memory management, for use inside tasks."""

from __future__ import annotations

import pyarrow as pa


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage.

    Arrow has its own allocator, while NumPy and other native code use the system allocator.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
