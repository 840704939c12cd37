"""Limit the memory footprint of long-lived Python workers."""

import ctypes
import sys

import pyarrow as pa


def release_unused() -> None:
    """Release freed memory to the operating system.

    Spark reuses Python workers across tasks, and both the Arrow and C allocators retain freed
    memory. Without this call, a worker would hold on to its peak memory from earlier stages.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))
