"""Parse log lines into attributes, timestamps and counters. Unparseable lines are skipped."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.functions.text import parse_count
from rainfare.operators.rows import with_columns_evaluated_once
from rainfare.sources.text_files import scan_numbered_lines

# Log syntax: NAME="value" attributes, one of which holds name:value counters. The second
# alternative in each pattern consumes malformed text to avoid rescanning it from every character.
_ATTRIBUTE_PATTERN = r'([^=]++)="([^"]*+)" *+|[^=]++'
_COUNTER_PATTERN = r"([^:]++:[^,]*+),?|[^:]++"

MAP, REDUCE = "map", "reduce"
_ATTEMPT_KINDS = {"MapAttempt": MAP, "ReduceAttempt": REDUCE}
STAGES = {
    "start": "START_TIME",
    "shuffle": "SHUFFLE_FINISHED",
    "sort": "SORT_FINISHED",
    "finish": "FINISH_TIME",
}
"""Maps each task stage to its timestamp attribute. The parsed columns are named ``<stage>_s``."""


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one text file per job into a log table. ``job_id`` is the path relative to ``path``."""
    lines = scan_numbered_lines(spark, path)
    return lines.select("line_no", "file_name", "line_text").toDF(
        "line_id", "job_id", "line_text"
    )


def explode_attributes(log: DataFrame) -> DataFrame:
    """Return one row per line and ``attr_name``, with the ``event`` and the last ``attr_value``."""
    split_lines = log.withColumn("halves", F.split("line_text", " ", 2))

    def extract_reversed(group: int) -> Column:
        return F.reverse(
            F.regexp_extract_all(F.get("halves", 1), F.lit(_ATTRIBUTE_PATTERN), group)
        )

    attr_name = F.col("attr_name")
    return (
        with_columns_evaluated_once(
            split_lines,
            event=F.get("halves", 0),
            names=extract_reversed(1),
            texts=extract_reversed(2),
        )
        .select("*", F.posexplode("names").alias("place", "attr_name"))
        .filter(
            (attr_name != "")
            & (F.array_position("names", attr_name) == F.col("place") + 1)
        )
        .select(
            "line_id",
            "job_id",
            "event",
            attr_name,
            F.get("texts", "place").alias("attr_value"),
        )
    )


def parse_event_lines(
    log: DataFrame, events: Iterable[str], **attributes: str
) -> DataFrame:
    """Parse lines of the given ``events`` into ``event`` and a column for each of ``attributes``.

    Each column holds the attribute's last value on the line, or null if the line has none.
    """
    # A single regex scans the whole line, and each capture group retains its last match. Values
    # temporarily keep their opening quote to distinguish empty values from missing ones.
    attribute_patterns = "".join(
        f'{re.escape(name)}=("[^"]*+)" *+|' for name in attributes.values()
    )
    line_pattern = rf'\A[^ ]*+ (?:{attribute_patterns}[^=]++(?:="[^"]*+" *+)?+|=)*+'
    replacement = "\n".join(f"${group}" for group in range(1, len(attributes) + 1))
    quoted_values = F.split(
        F.regexp_replace("line_text", line_pattern, replacement), "\n"
    )

    def extract_value(index: int) -> Column:
        return F.when(
            F.get("quoted", index) != "", F.substr(F.get("quoted", index), F.lit(2))
        )

    event_lines = log.withColumn("event", F.substring_index("line_text", " ", 1))
    matching_lines = event_lines.filter(
        F.col("event").isin(*events) & F.col("line_text").contains(" ")
    )
    attribute_columns = {
        column: extract_value(index) for index, column in enumerate(attributes)
    }
    return (
        with_columns_evaluated_once(matching_lines, quoted=quoted_values)
        .withColumns(attribute_columns)
        .drop("line_text", "quoted")
    )


def parse_epoch_seconds(millis_column: str) -> Column:
    """Parse a string column of epoch milliseconds into whole seconds, or null if malformed."""
    return F.call_function("div", parse_count(F.col(millis_column)), F.lit(1000))


def parse_attempt_lines(log: DataFrame, **attributes: str) -> DataFrame:
    """Parse timestamped attempt lines into their task, timestamps and requested ``attributes``.

    If a line has a start time, even a malformed one, its other timestamps are ignored. Otherwise,
    a line with a finish time yields that time and, for a reduce, its shuffle and sort end times.
    """
    lines = parse_event_lines(
        log, _ATTEMPT_KINDS, task_id="TASKID", **STAGES, **attributes
    )
    kind_cases = [
        F.when(F.col("event") == event, kind) for event, kind in _ATTEMPT_KINDS.items()
    ]
    lines = lines.dropna(subset="task_id").withColumn("kind", F.coalesce(*kind_cases))

    is_start = F.isnotnull("start")
    is_reduce_finish = ~is_start & F.isnotnull("finish") & (F.col("kind") == REDUCE)
    stage_conditions = {
        "start": is_start,
        "shuffle": is_reduce_finish,
        "sort": is_reduce_finish,
        "finish": ~is_start,
    }
    time_columns = {
        f"{stage}_s": F.when(stage_conditions[stage], parse_epoch_seconds(stage))
        for stage in STAGES
    }
    timestamped_lines = with_columns_evaluated_once(lines, **time_columns).dropna(
        how="all", subset=list(time_columns)
    )
    return timestamped_lines.select(
        "line_id", "job_id", "task_id", "kind", *attributes, *time_columns
    )


def extract_logged_times(log: DataFrame) -> DataFrame:
    """Unpivot attempt lines into one row per timestamp, as ``field`` and ``time_s``."""
    time_columns = [F.col(f"{stage}_s").alias(stage) for stage in STAGES]
    id_columns = ["line_id", "job_id", "task_id", "kind"]
    return (
        parse_attempt_lines(log)
        .unpivot(id_columns, time_columns, "field", "time_s")
        .dropna(subset="time_s")
    )


def parse_task_counters(log: DataFrame) -> DataFrame:
    """Return the last valid ``value`` per job, ``task_type``, ``task_id`` and ``counter_name``."""
    attributes = {"task_type": "TASK_TYPE", "task_id": "TASKID", "counters": "COUNTERS"}
    counter_lines = parse_event_lines(
        _filter_lines_containing(log, "COUNTERS"), ["Task"], **attributes
    ).dropna()
    pairs = F.posexplode(F.regexp_extract_all("counters", F.lit(_COUNTER_PATTERN), 1))
    counters = counter_lines.select("*", pairs.alias("place", "pair"))
    counters = counters.withColumn("pair", F.split("pair", ":", 2))
    # Pack the line id and position into one numeric key to avoid a sort-based aggregation.
    order_key = F.col("line_id").cast("decimal(19,0)") * 2**31 + F.col("place")
    return (
        with_columns_evaluated_once(counters, value=parse_count(F.get("pair", 1)))
        .dropna(subset="value")
        .groupBy(
            "job_id", "task_type", "task_id", F.get("pair", 0).alias("counter_name")
        )
        .agg(F.max_by("value", order_key).alias("value"))
    )


def get_counter_values(log: DataFrame, counter_name: str, task_type: str) -> DataFrame:
    """Return a counter's last ``value`` for each task of ``task_type`` that reports it."""
    condition = (F.col("task_type") == task_type) & (
        F.col("counter_name") == counter_name
    )
    counters = parse_task_counters(
        _filter_lines_containing(log, task_type, counter_name)
    )
    return counters.filter(condition).select("job_id", "task_id", "value")


def _filter_lines_containing(log: DataFrame, *substrings: str) -> DataFrame:
    """Keep lines that contain all ``substrings``, as a cheap prefilter before parsing."""
    for substring in substrings:
        log = log.filter(F.col("line_text").contains(substring))
    return log
