"""Run independent Spark jobs concurrently, so small jobs can use cores that large jobs leave idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_THREADS = 16


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield `submit(task, *args)`, which runs the task in a thread that inherits the caller's job group.

    A task may wait on one submitted before it. On exit, the context manager waits for all tasks and then
    re-raises the first failure in submission order, if any.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(_THREADS) as pool:

        def submit(task: Callable, *args) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(task), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()
