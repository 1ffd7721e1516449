"""Submit independent Spark jobs concurrently, so that small ones don't leave the cluster idle."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[T](
    spark: SparkSession, jobs: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run the jobs concurrently. If one fails, its exception is raised after all have finished."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = {
            name: pool.submit(make_inheritable(job)) for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}
