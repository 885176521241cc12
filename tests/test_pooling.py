"""Test pooling partner matching across time buckets and dense clusters of synthetic trips."""

from random import Random

import pytest

from rainfare.plans.fleet import pooling, queries, sql
from tests.awkward import write_archive
from tests.cases import ROUTE, after, trip, trips
from tests.support import assert_matches_sql, collect_sorted_rows, table


def generate_scattered_trips(offsets_secs, spread):
    rng = Random(7)

    def make_trip(offset_secs):
        coords = {
            axis: base + rng.randrange(spread) / 1000 for axis, base in ROUTE.items()
        }
        return trip(after(0, offset_secs), hack_license=rng.choice("abc"), **coords)

    return trips(*map(make_trip, rng.sample(offsets_secs, len(offsets_secs))))


def count_shuffled_rows(spark, job_group_id):
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        context.statusStore().lastStageAttempt(n).shuffleWriteRecords()
        for n in stage_ids
    )


@pytest.fixture
def job_group(spark):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "pooling")
    yield "pooling"
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_trips_are_not_shuffled_once_per_cell(spark, tmp_path, no_broadcast, job_group):
    rows = generate_scattered_trips(range(0, 30_000, 10), spread=40)
    data_dir = write_archive(tmp_path, {"trips": rows})
    assert_matches_sql(
        queries.poolable_trips(spark, data_dir), sql.POOLABLE_TRIPS, data_dir
    )
    # Each trip is shuffled once for the rain join and once for each side of the partner match.
    assert len(rows) < count_shuffled_rows(spark, job_group) < 4 * len(rows)


def test_finds_partners_across_time_buckets_and_dense_clusters(
    spark, tmp_path, monkeypatch, many_tasks
):
    monkeypatch.setattr(pooling, "_LEADERS", 2)
    dense_offsets = [*range(4500, 4800, 3), *range(6000, 6300, 3), *[14_400] * 100]
    rows = generate_scattered_trips(
        [*range(-300, 20_000, 15), *dense_offsets], spread=14
    )
    data_dir = write_archive(tmp_path, {"trips": rows})
    assert_matches_sql(
        queries.poolable_trips(spark, data_dir), sql.POOLABLE_TRIPS, data_dir
    )


@pytest.mark.parametrize(("max_gap", "last"), [(0, (None, None)), (300, (0, 1))])
def test_preserves_duplicate_trips(spark, max_gap, last):
    offsets_by_driver = {"a": 0, "b": 0, "c": 1}
    rows = trips(
        *(
            trip(after(0, offset), hack_license=driver)
            for driver, offset in offsets_by_driver.items()
        )
    )
    inputs = table(spark, "trips", [rows[0], *rows]), table(spark, "rain_readings", [])
    partners_df = pooling.find_pooling_partners(*inputs, max_gap)
    expected = [(0, 1, 0), (0, 1, 0), (1, 0, 0), (2, *last)]
    assert (
        collect_sorted_rows(partners_df, "trip_id", "partner_trip_id", "gap_secs")
        == expected
    )
