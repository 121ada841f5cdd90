"""Tests that job results are unaffected by repeated executor loss."""

import itertools
import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from blotter.cli import discover_table_jobs
from blotter.statements import load_statement
from tests.support.tables import assert_same_rows


@contextmanager
def losing_executors(spark):
    """Repeatedly drop all shuffle output and cached blocks, with exponential backoff so every job can finish."""
    context = spark._jsc.sc()
    stop_event = threading.Event()
    block_manager = context.env().blockManager()

    def inject_failures():
        delays = (0.2 * 1.1**step for step in itertools.count())
        while not stop_event.wait(next(delays)):
            context.dagScheduler().workerRemoved(
                "worker", block_manager.blockManagerId().host(), "lost on purpose"
            )
            for rdd_id in spark._jsc.getPersistentRDDs():
                block_manager.master().removeRdd(rdd_id, False)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize(
    "job",
    ["spatial_join", "incident_history", "density_clusters", "stream_deduplicate"],
)
def test_salted_sliced_iterative_and_stateful_jobs_recover_from_executor_loss(
    spark, awkward, as_if_huge, job
):
    with losing_executors(spark):
        rows = discover_table_jobs()[job](spark, awkward.path).collect()
    assert_same_rows(rows, awkward.query(load_statement(job)))
