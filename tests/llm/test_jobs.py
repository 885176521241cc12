"""Tests for the corpus CLI jobs and for resuming an interrupted pipeline, using synthetic texts."""

import os
import random

import pyarrow.parquet as pq
import pytest

from rainfare.llm.cli import main
from rainfare.llm.resuming import run_stages
from tests.llm.support import prose
from tests.llm.test_pipeline import write_corpus
from tests.support import stopping_at_commit

STAGES = [
    ("present", lambda spark, docs, corpus_dir: docs.filter("text IS NOT NULL")),
    ("long", lambda spark, docs, corpus_dir: docs.filter("length(text) > 1")),
]


def test_resume_reruns_only_incomplete_stage(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, [None, "a", "bb"], [])

    def run_pipeline():
        results = run_stages(spark, STAGES, corpus_dir, f"{tmp_path}/out")
        return [
            (os.path.basename(table_path), *stats) for _, table_path, *stats in results
        ]

    with stopping_at_commit(2):
        run_pipeline()
    assert run_pipeline() == [("attempt-1", 2, True), ("attempt-2", 1, False)]
    assert run_pipeline() == [("attempt-1", 2, True), ("attempt-2", 1, True)]
    write_corpus(tmp_path, [], [])
    assert run_pipeline() == [("attempt-1", 0, False)] * 2


def test_commands_can_be_chained(spark, tmp_path, capsys):
    clean_text = prose(random.Random(3), 30)
    corpus_dir = write_corpus(
        tmp_path, [clean_text, "too short", "a leaked answer"], ["leaked answer"]
    )
    clean_path = f"{corpus_dir}/kept"
    metrics_path = f"{corpus_dir}/ledger"
    main(
        [
            "decontaminate",
            f"{corpus_dir}/documents.parquet",
            f"{corpus_dir}/benchmark.parquet",
            clean_path,
        ]
    )
    assert sorted(pq.read_table(clean_path)["text"].to_pylist()) == [
        clean_text,
        "too short",
    ]
    main(["measure", clean_path, metrics_path])
    assert main(["ablate", metrics_path, "--policy", "1"]) == 0
    assert "|too_few_words|1|0|1|2|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize(
    "command, column, expected",
    [
        ("identify-languages {docs} {out}", "lang_pred", ["xx", "xx", "und"]),
        (
            "score-fluency {docs} {out} --held-out doc_id=1",
            "held_out",
            [False, True, False],
        ),
        ("dedup-lines {docs} {out} --min-lines 1", "text", ["one\ntwo", "three", None]),
        (
            "dedup-documents {docs} {out} --shingle-words 1 --similarity 0.6",
            "doc_id",
            [0, 2],
        ),
        (
            "encode {docs} {vocabulary} {out}",
            "token_ends",
            [[3, 4, 7], [3, 4, 7, 8, 13], []],
        ),
    ],
)
def test_cli_options_are_passed_to_operators(
    spark, tmp_path, command, column, expected
):
    corpus_dir = write_corpus(tmp_path, ["one\ntwo", "one\ntwo\nthree", None], [])
    paths = {
        "docs": f"{corpus_dir}/documents.parquet",
        "out": f"{corpus_dir}/out",
        "vocabulary": f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json",
    }
    assert main([arg.format(**paths) for arg in command.split()]) == 0
    assert pq.read_table(paths["out"]).sort_by("doc_id")[column].to_pylist() == expected


def test_rejects_unknown_policy():
    with pytest.raises(SystemExit, match="2"):
        main(["ablate", "ledger", "--policy", "99"])
