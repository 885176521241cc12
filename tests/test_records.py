"""Test record generation, range partitioning, sorting and validation."""

import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import pairwise

import pytest

from rainfare.plans.records import (
    generation,
    partitioning,
    queries,
    sorting,
    validation,
)
from rainfare.sources.fixed_width import read_records, write_records
from rainfare.sources.tables import load_table
from tests.support import archive_path, collect_sorted_rows, visible_files

KEYS = {"A": 0x80, "B": 0x00, "C": 0xFF, "E": 0x7F, "D": 0x7F}


def record(letter):
    return bytes([KEYS[letter]]) * 10 + letter.encode() * 90


@pytest.fixture
def unsorted(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "all").write_bytes(b"".join(map(record, KEYS)))
    return f"{tmp_path}/in"


def test_generated_records_depend_only_on_seed_and_id(spark):
    small_batch = collect_sorted_rows(generation.generate(spark, 50, 1))
    large_batch = collect_sorted_rows(generation.generate(spark, 90, 7))
    assert small_batch == large_batch[:50]
    assert not set(small_batch) & set(
        collect_sorted_rows(generation.generate(spark, 50, 1, seed=43))
    )


@pytest.mark.parametrize("count", [400, 4000, 40_000])
def test_generated_keys_are_uniform_and_unordered(spark, count):
    _, keys, values = zip(*collect_sorted_rows(generation.generate(spark, count, 4)))
    digit_counts = Counter(key[0] >> 4 for key in keys)
    assert all(
        abs(digit_counts[digit] - count / 16) <= 1.25 * count**0.5
        for digit in range(16)
    )
    assert abs(sum(a < b for a, b in pairwise(keys)) - count / 2) <= 2 * count**0.5
    assert len(set(values)) == count


@pytest.mark.parametrize("files", [1, 3, 12])
def test_concatenated_files_are_sorted_by_unsigned_bytes(
    spark, unsorted, tmp_path, files
):
    report = sorting.sort_with_verification(spark, unsorted, f"{tmp_path}/out", files)
    content = b"".join(path.read_bytes() for path in visible_files(tmp_path / "out"))
    assert content == b"".join(map(record, "BDEAC"))
    assert report.output_checksum == sum(zlib.crc32(record(letter)) for letter in KEYS)
    assert (report.first_key_hex, report.last_key_hex) == ("00" * 10, "ff" * 10)


def test_sort_does_not_overwrite_input(spark, unsorted):
    with pytest.raises(FileExistsError):
        sorting.sort_folder(spark, unsorted, unsorted, 2)


@pytest.mark.parametrize("kept", [1, 5], ids=["records lost", "out of order"])
def test_invalid_sort_output_fails_verification(
    spark, unsorted, tmp_path, monkeypatch, kept
):
    def copy_without_sorting(spark, source, target, *_):
        write_records(read_records(spark, source).limit(kept), target)

    monkeypatch.setattr(sorting, "sort_folder", copy_without_sorting)
    with pytest.raises(sorting.SortVerificationError):
        sorting.sort_with_verification(spark, unsorted, f"{tmp_path}/out", 2)


def test_duplicate_keys_are_valid_within_but_not_across_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, letters in {"1": "ADE", "2": "", "3": "DC"}.items():
        (tmp_path / "in" / name).write_bytes(b"".join(map(record, letters)))
    summary_df, errors_df = validation.write_validation_report(
        spark, f"{tmp_path}/in", f"{tmp_path}/out"
    )
    errors = collect_sorted_rows(errors_df, "file_name", "record_no", "kind")
    assert errors == [("1", 2, "within"), ("3", 1, "boundary")]
    checksum = sum(zlib.crc32(record(letter)) for letter in "ADEDC")
    assert collect_sorted_rows(summary_df, "n_records", "checksum", "order_errors") == [
        (5, checksum, 2)
    ]


def test_sorted_files_are_numbered_from_zero_with_disjoint_keys(
    spark, awkward_archive, many_tasks
):
    rows = collect_sorted_rows(
        queries.total_order_sort(spark, awkward_archive), "row_no", "file_no", "key_hex"
    )
    assert rows[0][1] == 0 and rows[-1][1] > 0
    for (_, file_no, key), (_, next_file_no, next_key) in pairwise(rows):
        assert next_file_no == file_no or (
            next_file_no == file_no + 1 and next_key > key
        )


def assert_even_splits(records_df, output_dir):
    buckets = collect_sorted_rows(
        partitioning.write_sampled_splits(records_df, 32, str(output_dir))
    )
    keys = sorted(key.hex() for key, in records_df.select("rec_key").collect())
    splits = [lower_bound for _, lower_bound, _ in buckets[1:]]
    assert [path.read_text().split() for path in visible_files(output_dir)] == [splits]
    assert buckets[0][1] is None and set(splits) <= set(keys)
    for split_no, split in enumerate(splits, 1):
        assert bisect_left(keys, split) <= (split_no / 32 + 0.01) * len(keys)
        assert bisect_right(keys, split) >= (split_no / 32 - 0.01) * len(keys)
    bucket_counts = Counter(bisect_right(splits, key) for key in keys)
    assert [(bucket, n) for bucket, _, n in buckets] == [
        (n, bucket_counts[n]) for n in range(32)
    ]


def test_splits_are_balanced_for_small_skewed_input(spark, awkward_archive, tmp_path):
    assert_even_splits(
        load_table(spark, awkward_archive, "sort_records"), tmp_path / "splits"
    )


def test_splits_are_balanced_when_input_exceeds_sample_size(spark, tmp_path):
    skewed_df = load_table(spark, archive_path("sf0.1"), "sort_records")
    records_df = skewed_df.unionByName(
        generation.generate(spark, 200_000, 4).drop("row_id")
    )
    assert_even_splits(records_df, tmp_path / "splits")


def test_empty_input_produces_no_splits(spark, empty_archive):
    assert queries.range_splits_sampled(spark, empty_archive).collect() == []
