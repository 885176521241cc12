"""Test the generic operators against brute-force results on skewed data."""

from bisect import bisect_right
from collections import Counter
from itertools import accumulate, groupby
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from rainfare.operators.intervals import count_active, count_overlaps, expand_intervals
from rainfare.operators.joins import lookup_join
from rainfare.operators.ordered import OrderedRows
from rainfare.operators.pruning import build_proximity_filter
from rainfare.operators.ranges import even_splits, sample_splits, with_range_id
from rainfare.operators.rows import last_per_key
from rainfare.operators.sampling import stratified_sample
from rainfare.operators.series import join_as_of, join_surrounding, aggregate_over_spans
from rainfare.operators.sessions import with_session_start
from rainfare.operators.sorting import sort_into_files
from rainfare.operators.statistics import exact_median, pearson
from rainfare.session import overridden
from tests.support import assert_same_rows, physical_plan, collect_sorted_rows, table


def generate_skewed_rows(count=300):
    """Generate (``key``, unique ``id``, ``value``) rows, about half with the key ``hot``."""
    rng = Random(3)
    keys = rng.choices(["hot", *"abcxyz"], [6, 1, 1, 1, 1, 1, 1], k=count)
    return [(key, row_id, rng.randrange(-5, 20)) for row_id, key in enumerate(keys)]


SKEWED_SCHEMA = "key string, id bigint, value bigint"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def max_partition_rows(df):
    return max(n for _, n in df.groupBy(F.spark_partition_id()).count().collect())


def test_last_per_key_returns_entire_row_including_nulls(spark):
    df = table(
        spark, SKEWED_SCHEMA, [("a", 1, 5), ("a", 2, None), (None, 4, 6), (None, 3, 7)]
    )
    last_df = last_per_key(df, ["key"], ["id"], n=F.count("*"))
    assert collect_sorted_rows(last_df) == [(None, 4, 6, 2), ("a", 2, None, 2)]


class TestLookupJoin:
    FACTS = [*generate_skewed_rows(), (None, -1, 0)]
    LOOKUP = [("hot", 3), ("a", 10), ("unused", 0), (None, 0)]

    def joined(self, spark, how):
        facts_df = table(spark, SKEWED_SCHEMA, self.FACTS)
        lookup_df = table(spark, "key string, least int", self.LOOKUP)
        return lookup_join(
            facts_df, lookup_df, ["key"], how, F.col("value") >= F.col("least")
        )

    def expected(self, how):
        min_values = {"hot": 3, "a": 10}
        matched = [row for row in self.FACTS if row[2] >= min_values.get(row[0], 99)]
        unmatched = [row for row in self.FACTS if row not in matched]
        inner = [(*row, min_values[row[0]]) for row in matched]
        left = inner + [(*row, None) for row in unmatched]
        return {
            "inner": inner,
            "left": left,
            "left_semi": matched,
            "left_anti": unmatched,
        }[how]

    def test_small_lookup_does_not_shuffle_facts(self, spark):
        joined_df = self.joined(spark, "left")
        assert "hashpartitioning" not in physical_plan(joined_df)
        assert_same_rows(collect_sorted_rows(joined_df), self.expected("left"))

    @pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
    def test_large_lookup_is_not_broadcast(self, spark, no_broadcast, how):
        joined_df = self.joined(spark, how)
        assert "Broadcast" not in physical_plan(joined_df)
        assert_same_rows(collect_sorted_rows(joined_df), self.expected(how))

    @pytest.mark.parametrize("size", [5, 8000])
    def test_large_lookup_splits_hot_key_across_partitions(
        self, spark, no_broadcast, many_tasks, size
    ):
        facts_df = spark.range(0, 8000, 1, 8).withColumn(
            "key", F.expr("if(id % 4 = 0, id, 1)")
        )
        lookup_df = spark.range(size, numPartitions=1).selectExpr(
            "int(id) AS key", "true AS found"
        )
        with overridden(spark, NO_COALESCE_CONF):
            joined_df = lookup_join(facts_df, lookup_df, ["key"])
            assert max_partition_rows(joined_df) <= 3000
            expected = [
                (n, (n if n % 4 == 0 else 1) < size or None) for n in range(8000)
            ]
            assert collect_sorted_rows(joined_df, "id", "found") == expected


class TestRanges:
    @pytest.mark.parametrize("count", [0, 1, 2, 3, 4, 7, 8, 100])
    def test_range_id_counts_splits_at_or_below_key(self, spark, count):
        rows = generate_skewed_rows()
        splits = sorted(
            (key, value) for key, _, value in Random(count).choices(rows, k=count)
        )
        ranged_df = with_range_id(
            table(spark, SKEWED_SCHEMA, rows), ["key", "value"], splits, "range"
        )
        expected = [(*row, bisect_right(splits, (row[0], row[2]))) for row in rows]
        assert_same_rows(collect_sorted_rows(ranged_df), expected)

    def test_binary_keys_sort_unsigned_with_nulls_first(self, spark):
        keys_df = table(
            spark,
            "key binary",
            [(None,), (b"\x7f\xff",), (b"\x80\x00",), (b"\xff\xff",)],
        )
        ranged_df = with_range_id(keys_df, ["key"], even_splits(4, 2), "range")
        assert [range_id for _, range_id in collect_sorted_rows(ranged_df)] == [
            0,
            1,
            2,
            3,
        ]

    def test_sampled_splits_partition_hot_key_evenly(self, spark):
        df = table(spark, SKEWED_SCHEMA, generate_skewed_rows())
        keys = ["key", "id"]
        ranged_df = with_range_id(df, keys, sample_splits(df, keys, 10), "range")
        assert collect_sorted_rows(ranged_df.groupBy("range").count()) == [
            (range_id, 30) for range_id in range(10)
        ]


@pytest.mark.parametrize("blocks", [1, 5, 64, 1000])
class TestOrderedRows:
    GROUPS = [
        list(rows)
        for _, rows in groupby(sorted(generate_skewed_rows()), key=lambda row: row[0])
    ]

    def ordered(self, spark, blocks):
        return OrderedRows.by_sampling(
            table(spark, SKEWED_SCHEMA, generate_skewed_rows()), "key", ["id"], blocks
        )

    def test_running_sums(self, spark, blocks):
        sums_df = self.ordered(spark, blocks).with_running_sums(
            {"n": F.lit(1), "sum": F.col("value")}
        )
        assert collect_sorted_rows(sums_df) == [
            (*row, row_number, total)
            for rows in self.GROUPS
            for row_number, (row, total) in enumerate(
                zip(rows, accumulate(r[2] for r in rows)), 1
            )
        ]

    def test_neighbours_skip_nulls_across_blocks(self, spark, blocks):
        sparse_id = F.when(F.col("value") > 17, F.col("id"))
        result_df = self.ordered(spark, blocks).with_neighbours(
            {"before": sparse_id}, {"after": sparse_id}
        )
        assert collect_sorted_rows(result_df) == [
            (
                *row,
                max((r[1] for r in rows if r[2] > 17 and r[1] < row[1]), default=None),
                min((r[1] for r in rows if r[2] > 17 and r[1] > row[1]), default=None),
            )
            for rows in self.GROUPS
            for row in rows
        ]


def test_window_splits_hot_key_across_partitions(spark, many_tasks):
    df = spark.range(30_000).withColumn("key", F.expr("if(id % 2 = 0, -1, id % 1001)"))
    with overridden(spark, NO_COALESCE_CONF):
        numbered_df = OrderedRows.by_sampling(df, "key", ["id"]).with_row_number(
            "place"
        )
        assert max_partition_rows(numbered_df.filter("place > 0")) < 7000


def test_window_over_small_groups_uses_single_shuffle(spark, many_tasks):
    df = spark.range(30_000).withColumn("key", F.col("id") % 1001)
    numbered_df = OrderedRows.by_sampling(df, "key", ["id"]).with_row_number("place")
    assert physical_plan(numbered_df).count("Exchange") == 1


class TestPruning:
    def kept(self, spark, points):
        spans_df = spark.range(-500, 20_000).selectExpr("id AS low", "id + 2 AS high")
        points_df = table(spark, "at bigint", [(point,) for point in points])
        return {
            low
            for low, _ in spans_df.filter(
                build_proximity_filter(points_df, 10, "low", "high", 1)
            ).collect()
        }

    def test_isolated_points_retain_only_nearby_spans(self, spark):
        assert self.kept(spark, [-7, None, 5000]) == {
            *range(-10, -5),
            *range(4997, 5002),
        }
        assert self.kept(spark, [None]) == set()

    @pytest.mark.parametrize(
        "points", [[n * n for n in range(100)], range(0, 200_000, 10)]
    )
    def test_no_false_negatives_with_many_points(self, spark, points):
        required = {
            low for point in points for low in range(point - 3, min(point + 2, 20_000))
        }
        assert required <= self.kept(spark, points)


@pytest.mark.parametrize("files", [1, 3, 8, 20])
def test_sort_splits_hot_key_across_partitions_but_not_files(spark, many_tasks, files):
    sorted_df = sort_into_files(
        table(spark, SKEWED_SCHEMA, generate_skewed_rows()), "key", ["id"], files
    )
    rows = sorted_df.collect()
    assert [row[:3] for row in rows] == sorted(generate_skewed_rows())
    file_names = [row.file_name for row in rows]
    assert file_names == sorted(file_names) and len(set(file_names)) <= files
    assert len({(row.key, row.file_name) for row in rows}) == len(
        {row.key for row in rows}
    )
    assert max_partition_rows(sorted_df) <= len(rows) / 4


def test_file_numbers_start_at_zero_when_first_key_is_hot(spark, many_tasks):
    df = table(
        spark, SKEWED_SCHEMA, [row for row in generate_skewed_rows() if row[0] >= "hot"]
    )
    file_names = collect_sorted_rows(
        sort_into_files(df, "key", ["id"], 8).select("file_name").distinct()
    )
    assert file_names == [
        (f"part-000000{file_no}",) for file_no in range(len(file_names))
    ]


class TestIntervals:
    SCHEMA = "key string, id bigint, start bigint, end bigint"
    ROWS = [
        (key, n, n % 37 - 9, n % 37 - 9 + length)
        for key, n, length in generate_skewed_rows(120)
    ]

    def intervals(self, spark):
        return table(
            spark, self.SCHEMA, [*self.ROWS, ("a", -1, None, 4), ("a", -2, 4, None)]
        )

    def test_long_interval_is_expanded_across_partitions(self, spark):
        points_df = expand_intervals(
            table(spark, "start bigint, end bigint", [(-5, 100_000)]), "at"
        )
        assert collect_sorted_rows(points_df) == [
            (point,) for point in range(-5, 100_000)
        ]
        assert max_partition_rows(points_df) < 40_000

    @pytest.mark.parametrize("width", [1, 7, 1000])
    def test_active_counts(self, spark, width):
        active_counts, id_sums = Counter(), Counter()
        for key, row_id, start, end in self.ROWS:
            for point in range(start, end):
                active_counts[key, point] += 1
                id_sums[key, point] += row_id
        points_df = expand_intervals(
            count_active(self.intervals(spark), ["key"], ["id"], width), "at"
        )
        expected = [
            (*group_key, count, id_sums[group_key])
            for group_key, count in active_counts.items()
        ]
        assert_same_rows(
            collect_sorted_rows(points_df, "key", "at", "active", "id"), expected
        )

    @pytest.mark.parametrize("blocks", [1, 40])
    def test_overlap_counts(self, spark, blocks):
        valid_rows = [row for row in self.ROWS if row[2] < row[3]]
        expected = [
            (
                row_id,
                key,
                sum(k == key and s < end and start < e for k, _, s, e in valid_rows)
                - 1,
            )
            for key, row_id, start, end in valid_rows
        ]
        assert (
            collect_sorted_rows(
                count_overlaps(self.intervals(spark), "key", "id", blocks)
            )
            == expected
        )


class TestSeries:
    MINUTES = [-70_000, -61, -1, 0, 1, 59, 60, 125, 126, 400, 65_536, 3_000_000]
    PROBES = [
        -5_000_000,
        *range(-130, 470),
        65_535,
        65_536,
        65_597,
        2_999_999,
        9_000_000,
    ]

    def tables(self, spark):
        facts_df = table(
            spark, "minute bigint", [(minute,) for minute in [None, *self.PROBES]]
        )
        return facts_df, table(
            spark, "minute bigint", [(minute,) for minute in self.MINUTES]
        )

    @pytest.mark.parametrize("max_age", [0, 60, 200])
    def test_as_of_join(self, spark, max_age):
        joined_df = join_as_of(*self.tables(spark), max_age)
        assert collect_sorted_rows(joined_df, "minute", "latest.minute") == [
            (None, None)
        ] + [
            (
                probe,
                max(
                    (m for m in self.MINUTES if 0 <= probe - m <= max_age), default=None
                ),
            )
            for probe in self.PROBES
        ]

    def test_joins_surrounding_rows_at_any_distance(self, spark):
        actual = collect_sorted_rows(
            join_surrounding(*self.tables(spark)), "minute", "latest.*", "upcoming.*"
        )
        assert actual == [(None, None, None)] + [
            (
                probe,
                max((m for m in self.MINUTES if m <= probe), default=None),
                min((m for m in self.MINUTES if m > probe), default=None),
            )
            for probe in self.PROBES
        ]

    def test_aggregates_over_spans_of_any_length(self, spark):
        bounds = sorted({*self.PROBES[::23], *self.PROBES[-5:], *range(-3, 10)})
        spans = [
            (f"{start}..{end}", start, end)
            for start in bounds
            for end in bounds
            if start < end
        ]
        series_df = self.tables(spark)[1].withColumns(
            {"n": F.lit(1), "top": F.col("minute")}
        )
        spans_df = table(spark, "name string, start bigint, end bigint", spans)
        result_df = aggregate_over_spans(
            spans_df, "name", series_df, {"n": F.sum, "top": F.max}
        )
        minutes_by_span = {
            name: [m for m in self.MINUTES if start <= m < end]
            for name, start, end in spans
        }
        expected = [
            (name, len(ms) or None, max(ms, default=None))
            for name, ms in minutes_by_span.items()
        ]
        assert_same_rows(collect_sorted_rows(result_df), expected)


def test_nested_span_does_not_end_session_early(spark):
    spans = [
        ("a", 0, 100),
        ("a", 5, 6),
        ("a", 110, 110),
        ("a", 121, 130),
        ("b", 125, 125),
    ]
    sessionized_df = with_session_start(
        table(spark, "key string, first int, last int", spans), "key", 10
    )
    assert [row[-1] for row in collect_sorted_rows(sessionized_df)] == [
        0,
        0,
        0,
        121,
        125,
    ]


def test_medians_are_exact_for_odd_and_even_counts(spark):
    rows = [*generate_skewed_rows(), ("one", -1, 4), ("two", -2, 1), ("two", -3, 2**40)]
    values_by_key = {
        key: [value for k, _, value in rows if k == key] for key, _, _ in rows
    }
    expected = [
        (key, float(median(v)), len(v), sum(v)) for key, v in values_by_key.items()
    ]
    medians_df = exact_median(
        table(spark, SKEWED_SCHEMA, rows), ["key"], "value", sums=["value"]
    )
    assert_same_rows(collect_sorted_rows(medians_df), expected)


def test_correlation_with_constant_column_is_null(spark):
    df = spark.range(50).select(
        "id", (3 - F.col("id")).alias("down"), F.lit(0.1).alias("flat")
    )
    negative_corr, constant_corr = df.agg(
        pearson("id", "down"), pearson("id", "flat")
    ).first()
    assert negative_corr == pytest.approx(-1) and constant_corr is None


def test_stratified_sample_selects_lowest_hashes_regardless_of_input_order(spark):
    df = table(spark, SKEWED_SCHEMA, [*generate_skewed_rows(), ("rare", -1, 0)])
    sample_hash = F.shiftrightunsigned(F.xxhash64(F.lit(7), "id"), 1)
    hashed_rows = sorted(df.select("key", sample_hash, "id").collect())
    expected = []
    for key, stratum in groupby(hashed_rows, key=lambda row: row.key):
        ids = [row.id for row in stratum]
        expected += [
            (key, row_id, len(ids), len(ids) / len(ids[:10])) for row_id in ids[:10]
        ]
    for source_df in (df, df.repartition(3).sortWithinPartitions("value")):
        sample_df = stratified_sample(source_df, ["key"], "id", size=10, seed=7)
        assert_same_rows(
            collect_sorted_rows(sample_df, "key", "id", "stratum_rows", "weight"),
            expected,
        )
