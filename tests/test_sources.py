"""Test I/O for text files, fixed-width record files, scratch storage and the database."""

from random import Random
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from rainfare.session import overridden
from rainfare.sources import database, filesystem, scratch
from rainfare.sources.fixed_width import RecordLayout, read_records, write_records
from rainfare.sources.task_io import StagedFileWriter
from rainfare.sources.text_files import (
    INPUT_ORDER_COLUMNS,
    scan_lines,
    scan_numbered_lines,
    write_line_files,
)
from tests.support import collect_sorted_rows, table, visible_files


class TestText:
    def test_line_positions_are_independent_of_input_splits(self, spark, tmp_path):
        files = {
            "b": ["", " x ", *map(str, range(300)), ""],
            "a 1+%": ["same"] * 40,
            "c": [],
        }
        for name, lines in files.items():
            (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
        expected = [
            (name, *line)
            for name in sorted(files)
            for line in enumerate(files[name], 1)
        ]
        with overridden(spark, {"spark.sql.files.maxPartitionBytes": "64"}):
            numbered_rows = collect_sorted_rows(
                scan_numbered_lines(spark, str(tmp_path))
            )
            ordered_rows = scan_lines(spark, str(tmp_path)).collect()
        assert numbered_rows == [
            (*row, row_no) for row_no, row in enumerate(expected, 1)
        ]
        ordered_rows.sort(
            key=lambda row: [row[column] for column in INPUT_ORDER_COLUMNS]
        )
        assert [row.line_text for row in ordered_rows] == [
            text for _, _, text in expected
        ]

    def test_numbering_reads_in_place_and_is_stable_across_partition_settings(
        self, spark, no_broadcast, tmp_path
    ):
        (tmp_path / "lines").write_text(
            "".join(f"{number}\n" for number in range(1, 2_001))
        )
        with overridden(spark, {"spark.sql.files.openCostInBytes": "1"}):
            numbered_df = scan_numbered_lines(spark, str(tmp_path))
        assert numbered_df.sparkSession is spark
        assert (tmp_path / "lines").as_uri() in numbered_df.inputFiles()
        expected = [(number, str(number)) for number in range(1, 2_001)]
        for setting in ("leafNodeDefaultParallelism", "files.maxPartitionBytes"):
            with overridden(spark, {f"spark.sql.{setting}": "100"}):
                assert (
                    collect_sorted_rows(numbered_df, "line_no", "line_text") == expected
                )
        assert collect_sorted_rows(
            numbered_df.filter("line_text = '1500'"), "row_no"
        ) == [(1500,)]

    def test_file_written_by_multiple_tasks_is_complete(
        self, spark, many_tasks, tmp_path
    ):
        lines = [(-number, "large", f"é{number}") for number in range(500)] + [
            (1, "small", "")
        ]
        write_line_files(table(spark, "trip_lines", lines), f"{tmp_path}/out put")
        assert {
            path.name: path.read_text() for path in visible_files(tmp_path / "out put")
        } == {
            "large": "".join(f"é{number}\n" for number in reversed(range(500))),
            "small": "\n",
        }
        assert not list(tmp_path.glob("*/_pieces*"))

    @pytest.mark.parametrize("name", ["../escape", "_hidden", ""])
    def test_rejects_invalid_file_name(self, spark, tmp_path, name):
        with pytest.raises(Exception, match="plain, visible file"):
            write_line_files(
                table(spark, "trip_lines", [(1, name, "x")]), f"{tmp_path}/out"
            )


def test_finish_files_is_idempotent(tmp_path):
    staging = tmp_path / "staging"
    target = tmp_path / "target"
    for folder in (staging, target):
        folder.mkdir()
    for letter in "abc":
        (staging / letter).write_text(letter)
    part_paths = [[f"{staging}/a"], [f"{staging}/c", f"{staging}/b"]]
    batch = pa.record_batch({"file_name": ["one", "two"], "pieces": part_paths})
    for _ in range(2):
        list(
            StagedFileWriter(staging.as_uri(), target.as_uri()).finish_files(
                iter([batch])
            )
        )
        assert [path.read_text() for path in visible_files(target)] == ["a", "cb"]


class TestRecords:
    @pytest.mark.parametrize(
        "layout", [RecordLayout(), RecordLayout(3, 4), RecordLayout(1, 0)]
    )
    def test_round_trip_preserves_bytes(self, spark, tmp_path, layout):
        rng = Random(2)
        lengths = (layout.key_length, layout.value_length)
        records = [tuple(map(rng.randbytes, lengths)) for _ in range(200)]
        write_records(table(spark, "sort_records", records), f"{tmp_path}/out", layout)
        content = b"".join(
            path.read_bytes() for path in visible_files(tmp_path / "out")
        )
        assert content == b"".join(key + value for key, value in records)
        assert (
            read_records(spark, f"{tmp_path}/out", layout=layout).collect() == records
        )

    @pytest.mark.parametrize("size", [1, 5, 1000])
    def test_record_positions_are_independent_of_input_splits(
        self, spark, tmp_path, size
    ):
        for name, content in {
            "x": b"a1b2c3",
            "y": b"",
            "z": b"d4",
            "_log": b"?",
        }.items():
            (tmp_path / name).write_bytes(content)
        extra_columns = ("previous_key", "file_name", "file_no", "record_no", "row_no")
        records_df = read_records(
            spark,
            str(tmp_path),
            *extra_columns,
            layout=RecordLayout(1, 1),
            split_bytes=size,
        )
        assert collect_sorted_rows(records_df) == [
            (b"a", b"1", None, "x", 0, 1, 1),
            (b"b", b"2", b"a", "x", 0, 2, 2),
            (b"c", b"3", b"b", "x", 0, 3, 3),
            (b"d", b"4", b"c", "z", 2, 1, 4),
        ]

    def test_rejects_truncated_file(self, spark, tmp_path):
        (tmp_path / "cut").write_bytes(bytes(150))
        with pytest.raises(Exception, match="whole 100-byte records"):
            read_records(spark, f"{tmp_path}/cut").collect()

    def test_rejects_record_with_wrong_field_lengths(self, spark, tmp_path):
        with pytest.raises(Exception, match="does not match"):
            write_records(
                table(spark, "sort_records", [(bytes(9), bytes(91))]), f"{tmp_path}/out"
            )

    def test_rejects_existing_output_folder(self, spark, tmp_path):
        with pytest.raises(FileExistsError):
            write_records(table(spark, "sort_records", []), str(tmp_path))


class TestScratch:
    def test_materialize_writes_to_session_checkpoint_dir(self, spark):
        files = scratch.materialize(spark.range(3)).inputFiles()
        root = spark.conf.get(
            scratch.CHECKPOINT_DIR, spark.sparkContext.getCheckpointDir()
        )
        assert files and all(
            urlparse(file).path.startswith(urlparse(root).path) for file in files
        )

    def test_cluster_requires_checkpoint_dir(self):
        cluster_session = Mock(
            **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
        )
        cluster_session.sparkContext.getCheckpointDir.return_value = None
        with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
            scratch.get_scratch_root(cluster_session)

    def test_scope_deletes_only_folders_created_within_it(self, spark):
        before_scope = scratch.create_work_folder(spark)
        with scratch.scratch_scope():
            in_scope = scratch.create_work_folder(spark)
        after_scope = scratch.create_work_folder(spark)
        remaining = [
            path
            for path in (before_scope, in_scope, after_scope)
            if filesystem.exists(spark, path)
        ]
        assert remaining == [before_scope, after_scope]

    def test_temporary_folder_cleanup_preserves_other_folders(self, spark):
        other_folder = scratch.create_work_folder(spark)
        with scratch.temporary_folder(spark) as temp_folder:
            filesystem.touch(spark, f"{temp_folder}/file")
        assert filesystem.exists(spark, other_folder) and not filesystem.exists(
            spark, temp_folder
        )


class TestDatabase:
    HITS = [("/",), ("/",), ("/ ",), ("",), (None,)]

    def test_task_retry_does_not_duplicate_rows(self, spark, monkeypatch):
        original_jdbc = DataFrameWriter.jdbc
        retry_modes = ["append"]

        def write_and_retry_once(writer, url, table_name, mode, options):
            original_jdbc(writer, url, table_name, mode, options)
            while retry_modes:
                original_jdbc(writer, url, table_name, retry_modes.pop(), options)

        monkeypatch.setattr(DataFrameWriter, "jdbc", write_and_retry_once)
        with database.scratch_database(spark) as db:
            db.write(table(spark, "url string", [("/",), ("/",)]), "hits")
            assert collect_sorted_rows(db.read("hits"), "url") == [("/",), ("/",)]

    def test_temporary_table_is_dropped_on_exit(self, spark):
        with database.scratch_database(spark) as db:
            with db.temporary_table("hits") as table_name:
                db.write(
                    table(spark, "url string", [("/",)]), table_name, mode="overwrite"
                )
            with pytest.raises(Exception, match="does not exist"):
                db.read(table_name)

    def test_cluster_requires_shared_database(self, spark, monkeypatch):
        monkeypatch.setattr(database, "runs_in_one_process", lambda _: False)
        with pytest.raises(RuntimeError, match=database.SCRATCH_URL):
            database.scratch_database(spark).__enter__()
