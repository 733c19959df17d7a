"""Reduce the memory footprint of long-lived Python workers."""

import ctypes
import gc
import sys

import pyarrow as pa


def release_memory() -> None:
    """Release this worker's unused memory to the operating system.

    Workers are reused across operators, and allocators retain freed memory. Without this call, a
    worker's footprint grows well beyond the peak usage of any single operator.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
