"""Run independent Spark actions concurrently so straggler tasks do not leave executors idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

TaskSubmitter = Callable[[Callable[[], object]], Future]


@contextmanager
def background(spark: SparkSession) -> Iterator[TaskSubmitter]:
    """Yield a thread pool submit function. On exit, wait for all tasks and re-raise any failure."""
    futures: list[Future] = []
    with ThreadPoolExecutor() as pool:

        def submit(task: Callable[[], object]) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(task)))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()
