import threading
import time

import pytest

from sheetfold.concurrency import run_concurrently
from sheetfold.scratch import staging_location, working_area


def test_steps_run_concurrently_and_return_results_in_order(spark):
    barrier = threading.Barrier(2, timeout=30)

    def wait_and_return(result):
        barrier.wait()
        return result

    assert run_concurrently(
        spark, lambda: wait_and_return("a"), lambda: wait_and_return("b")
    ) == ["a", "b"]


def test_steps_inherit_working_area_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "caller")
    with working_area(spark) as folder:
        location, owner = run_concurrently(
            spark, lambda: staging_location(spark), lambda: sc.getLocalProperty("owner")
        )
    sc.setLocalProperty("owner", None)
    assert location.startswith(folder) and owner == "caller"


def test_error_is_raised_after_other_steps_finish(spark):
    completed = []

    def slow_step():
        time.sleep(0.3)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_step)
    assert completed
