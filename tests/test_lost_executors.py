"""Counts, cursors and ids must be deterministic when shuffle output is lost and stages are retried."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

from pyspark.sql import SparkSession
from dishledger.plans.merges import surrogate_keys
from tests.compare import collect_sorted_rows


@contextmanager
def losing_each_shuffle_once(spark: SparkSession) -> Iterator[set[int]]:
    """Simulate executor loss by unregistering each new shuffle's map output once, as soon as any is available."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = Event()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    existing_shuffle_ids = get_shuffle_ids()
    lost_shuffle_ids = set()

    def drop_shuffle_outputs() -> None:
        while not stop_event.wait(0.002):
            for shuffle_id in (
                get_shuffle_ids() - existing_shuffle_ids - lost_shuffle_ids
            ):
                if tracker.getNumAvailableOutputs(shuffle_id):
                    tracker.unregisterAllMapAndMergeOutput(shuffle_id)
                    lost_shuffle_ids.add(shuffle_id)

    thread = Thread(target=drop_shuffle_outputs)
    thread.start()
    try:
        yield lost_shuffle_ids
    finally:
        stop_event.set()
        thread.join()


def test_surrogate_keys_are_stable_across_stage_retries(spark, data):
    with losing_each_shuffle_once(spark) as lost_shuffle_ids:
        keys_df = surrogate_keys(spark, str(data / "sf0.01"))
    assert lost_shuffle_ids
    assert collect_sorted_rows(keys_df) == collect_sorted_rows(
        surrogate_keys(spark, str(data / "sf0.01"))
    )
