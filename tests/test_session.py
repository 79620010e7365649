"""Test shared scratch storage, observed metrics and concurrent step execution."""

import threading
from types import SimpleNamespace

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from idlewatch.session import (
    materialize,
    make_output_path,
    get_shared_dir,
    run_concurrently,
    stage,
    store_with_metrics,
)


def test_scratch_paths_are_under_shared_dir(spark):
    assert make_output_path(spark, "job").startswith(get_shared_dir(spark))
    assert materialize(spark.range(3)).count() == 3
    assert get_shared_dir(spark) in spark.sparkContext.getCheckpointDir()
    assert (
        get_shared_dir(spark).removeprefix("file:")
        in stage(spark.range(3)).inputFiles()[0]
    )


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("store", [materialize, stage])
@pytest.mark.parametrize(("n_rows", "total"), [(5, 10), (0, None)])
def test_metrics_are_collected_during_write(spark, store, n_rows, total):
    stored_df, metrics = store_with_metrics(
        store, spark.range(n_rows), F.count("*"), F.sum("id")
    )
    assert metrics == [stored_df.count(), total] == [n_rows, total]


def test_metrics_are_recomputed_on_observation_timeout(spark, monkeypatch):
    release_event = threading.Event()
    monkeypatch.setattr(Observation, "get", property(lambda _: release_event.wait()))
    monkeypatch.setattr("idlewatch.session._REPORT_SECONDS", 0.1)
    _, metrics = store_with_metrics(materialize, spark.range(5), F.sum("id"))
    release_event.set()
    assert metrics == [10]


def test_steps_run_concurrently_and_preserve_result_order(spark):
    barrier = threading.Barrier(2, timeout=30)
    steps = [lambda n=n: (barrier.wait(), spark.range(n).count()) for n in (3, 2)]
    assert [count for _, count in run_concurrently(spark, steps)] == [3, 2]


def test_step_failure_is_raised_after_other_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(3).count())]
        )
    assert counts == [3]
