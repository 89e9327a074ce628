"""Test that Python workers keep peak memory low and release memory after a task, using synthetic vectors."""

import os
import threading
import tracemalloc
from pathlib import Path

import numpy as np

from driftscope.kernels.transport import relative_cost, squared_distances
from driftscope.operators.chunks import map_rows


def test_in_place_transport_returns_same_cost_and_allocates_one_extra_matrix():
    distances = squared_distances(*np.random.default_rng(5).normal(size=(2, 1000, 8)))
    expected = relative_cost(distances)
    tracemalloc.start()
    try:
        assert relative_cost(distances, overwrite=True) == expected
        assert tracemalloc.get_traced_memory()[1] < 1.5 * distances.nbytes
    finally:
        tracemalloc.stop()


def test_worker_returns_freed_memory_to_os(spark):
    def allocate_memory(_row_id: int) -> tuple[int, int]:
        blocks = [np.ones(8192) for _ in range(3000)]
        # Keep a few blocks alive after the task so that trimming the top of the heap is not enough.
        threading.current_thread().kept_blocks = blocks[::-100]
        return os.getpid(), int(Path("/proc/self/statm").read_text().split()[1])

    (task_stats,) = map_rows(
        spark.range(1, numPartitions=1),
        allocate_memory,
        ["id"],
        "pid long, pages long",
        keep=[],
    ).collect()
    idle_pages = int(Path(f"/proc/{task_stats.pid}/statm").read_text().split()[1])
    assert (task_stats.pages - idle_pages) * os.sysconf("SC_PAGE_SIZE") > 100 * 2**20
