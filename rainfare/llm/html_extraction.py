"""Main-text extraction by inferring each host's template (Arasu and Garcia-Molina, 2003).

1. Each page is parsed into a token sequence (see ``markup``). A token's *occurrence vector* is its
   count on each page of its host. The vector is never materialized: a sum of hashes serves as its
   fingerprint, so a host of any size can be aggregated in parallel.
2. Frequent tokens with the same vector form an *equivalence class*. They are either generated by
   the same template fragment or co-occur by chance.
3. A class is valid if, on nearly every page, its tokens appear in a consistent order and its
   occurrences nest within those of other classes. The nested valid classes form the template.
4. The remaining content fills the template's slots, some of which hold the article (see ``slots``).

A token must appear on a minimum fraction of its host's pages, so a template is at most ten times
the mean page length, regardless of the number of pages.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.llm.markup import Page, is_text_token
from rainfare.llm.slots import Layout, Template
from rainfare.llm.tasks import (
    Columns,
    arrow_schema,
    stored,
    unique_column_name,
    valid_text,
    with_derived_columns,
)

MIN_PAGES = 3

# Minimum fraction of a host's pages that must contain a tag class and a text token, respectively.
_TAG_SUPPORT, _TEXT_SUPPORT = 0.1, 0.5
# Maximum fraction of its pages on which a valid class may be out of order, to allow malformed HTML.
_MAX_VIOLATION_RATIO = 0.1
_HOST = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*+://|//)?(?:[^/?#@]*+@)?(\[[^\]]*+\]|[^/?#:]*+)"
_OUTLINE_SCHEMA = """
    sequence array<long>, tokens array<long>, counts array<long>,
    texts array<long>, slots array<long>, prose array<long>
"""
_TOKEN_STATS_SCHEMA = "host string, token long, faults long, parent long, chars long"


def extract_main_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Add each page's article ``text`` and its length in code points, ``n_chars``.

    ``pages`` must have ``url`` and ``html`` columns. Character references are decoded, whitespace
    within a block is collapsed, and blocks are separated by a blank line. Null html and pages with
    no article produce an empty text. A page with no host, or whose host has fewer than
    ``min_pages`` pages, has no template and is extracted from its own markup alone. Duplicate rows
    are preserved, and other columns pass through unless their names collide with an output column.
    """
    join_key, tokens_col, chars_col = (
        unique_column_name(pages, name) for name in ("_host", "_tokens", "_chars")
    )
    entries = F.collect_list(F.struct("token", "slot_chars"))
    templates = (
        infer_templates(pages, min_pages)
        .groupBy(F.col("host").alias(join_key))
        .agg(entries["token"].alias(tokens_col), entries["slot_chars"].alias(chars_col))
    )
    joined = pages.withColumn(join_key, _host()).join(
        stored(templates), join_key, "left"
    )
    inputs = [valid_text("html"), *map(F.col, (join_key, tokens_col, chars_col))]
    extracted = with_derived_columns(
        joined, _extract_articles, "text string", inputs
    ).drop(join_key, tokens_col, chars_col)
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def infer_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Infer each host's template, returning one row per ``host`` and template ``token``.

    ``place`` is the token's position in the class ``class_id``, which appears on ``n_pages`` pages
    and is nested in the class ``parent_id``. ``slot_chars`` is the mean length per page of the
    non-template prose in any slot that the token opens.
    """
    outlines = with_derived_columns(
        pages.select(
            _host().alias("host"), F.xxhash64("url", "html").alias("page"), "html"
        ),
        _parse_outlines,
        _OUTLINE_SCHEMA,
        [valid_text("html")],
    )
    outlines = stored(outlines.drop("html").filter("host != '' AND size(sequence) > 0"))
    classes = stored(_find_equivalence_classes(outlines, min_pages))
    classes_by_host = stored(
        classes.groupBy("host").agg(F.collect_list("members").alias("classes"))
    )
    token_stats = (
        outlines.drop("page", "tokens", "counts")
        .join(classes_by_host, "host")
        .mapInArrow(
            partial(_collect_token_stats, layout=arrow_schema(_TOKEN_STATS_SCHEMA)),
            _TOKEN_STATS_SCHEMA,
        )
        .groupBy("host", "token")
        .agg(F.sum("faults"), F.min("parent"), F.sum("chars"))
    )
    token_stats = stored(
        token_stats.toDF("host", "token", "faults", "parent_id", "chars")
    )
    class_stats = token_stats.select(
        "host", F.col("token").alias("class_id"), "faults", "parent_id"
    )
    return (
        classes.withColumn("class_id", F.col("members")[0])
        .join(class_stats, ["host", "class_id"])
        .filter(F.col("faults") <= _MAX_VIOLATION_RATIO * F.col("n_pages"))
        .select("*", F.posexplode("members").alias("place", "token"))
        .join(token_stats.select("host", "token", "chars"), ["host", "token"], "left")
        .withColumn("slot_chars", F.coalesce("chars", F.lit(0)) / F.col("n_pages"))
        .select(
            "host", "class_id", "parent_id", "n_pages", "place", "token", "slot_chars"
        )
    )


def _host() -> Column:
    return F.lower(F.regexp_extract(valid_text("url"), _HOST, 1))


def _find_equivalence_classes(outlines: DataFrame, min_pages: int) -> DataFrame:
    """Return each ``host``'s frequent multi-token classes, with their ``members`` in page order."""
    entry_hash = F.xxhash64("page", "entry.counts")
    is_text = F.col("token") % 2 == 1
    page_counts = outlines.groupBy("host").agg(F.count("*").alias("host_pages"))
    vectors = (
        outlines.select("host", "page", F.posexplode(F.arrays_zip("tokens", "counts")))
        .withColumnRenamed("col", "entry")
        .groupBy("host", F.col("entry.tokens").alias("token"))
        .agg(
            F.count("*").alias("n_pages"),
            F.xxhash64(
                F.bit_xor(entry_hash), F.sum(F.shiftright(entry_hash, 40))
            ).alias("vector"),
            F.sum("pos").alias("depth"),
        )
        .filter(F.col("n_pages") >= min_pages)
    )
    min_support = F.when(is_text, _TEXT_SUPPORT).otherwise(_TAG_SUPPORT)
    return (
        stored(vectors)
        .join(stored(page_counts), "host")
        .filter(F.col("n_pages") >= min_support * F.col("host_pages"))
        .groupBy("host", "n_pages", "vector")
        .agg(
            F.array_sort(F.collect_list(F.struct("depth", "token")))["token"].alias(
                "members"
            ),
            F.bool_and(is_text).alias("is_all_text"),
        )
        # Text that recurs without any markup of its own is quoted content, not template output.
        .filter("size(members) > 1 AND NOT is_all_text")
        .select("host", "n_pages", "members")
    )


def _parse_outlines(html: pa.Array) -> Columns:
    columns = defaultdict(list)
    for source in html.to_pylist():
        page = Page(source)
        layout, counts = Layout(page), Counter(page.tokens)
        blocks = [block for block in page.blocks if not layout.is_chrome[block.element]]
        columns["sequence"].append(page.tokens)
        columns["tokens"].append(list(counts))
        columns["counts"].append(list(counts.values()))
        columns["texts"].append([block.token for block in blocks])
        columns["slots"].append(
            [page.elements[layout.slot[b.element]].role for b in blocks]
        )
        columns["prose"].append([block.prose for block in blocks])
    return columns


def _collect_token_stats(
    batches: Iterator[pa.RecordBatch], layout: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Check each page's class nesting and slot sizes, aggregating each batch by host and token."""
    for batch in batches:
        members, violations, parents, chars = {}, Counter(), {}, Counter()
        input_cols = ("host", "sequence", "texts", "slots", "prose")
        columns = (batch[name].to_numpy(zero_copy_only=False) for name in input_cols)
        for row_index, (host, sequence, *blocks) in enumerate(zip(*columns)):
            if host not in members:
                members[host] = {
                    token: (tokens[0], position, len(tokens))
                    for tokens in batch["classes"][row_index].as_py()
                    for position, token in enumerate(tokens)
                }
            invalid_classes, page_parents = check_nesting(
                sequence.tolist(), members[host]
            )
            violations.update((host, class_id) for class_id in invalid_classes)
            for class_id, parent in page_parents.items():
                parents[host, class_id] = min(
                    parent, parents.get((host, class_id), parent)
                )
            for text_token, slot, prose_chars in zip(*map(np.ndarray.tolist, blocks)):
                if slot in members[host] and text_token not in members[host]:
                    chars[host, slot] += prose_chars
        rows = [
            (*key, violations[key], parents.get(key), chars[key])
            for key in {*violations, *parents, *chars}
        ]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(layout.names, row)) for row in rows], layout
        )


def check_nesting(
    sequence: Sequence[int], members: Mapping[int, tuple[int, int, int]]
) -> tuple[set[int], dict[int, int]]:
    """Return the out-of-order or improperly nested classes, and each class's parent (0 if none).

    ``members`` maps each token to its class id, its position in the class and the class size.
    """
    invalid_classes = set()
    parents = {}
    next_positions = {}
    for class_id, position, size in filter(None, map(members.get, sequence)):
        if position == 0 and class_id not in next_positions:
            parents.setdefault(class_id, next(reversed(next_positions), 0))
            next_positions[class_id] = 0
        if next_positions.get(class_id) != position:
            invalid_classes.add(class_id)
            continue
        while next(reversed(next_positions)) != class_id:
            invalid_classes.add(next_positions.popitem()[0])
        next_positions[class_id] += 1
        if next_positions[class_id] == size:
            del next_positions[class_id]
    return invalid_classes | set(next_positions), parents


def _extract_articles(
    html: pa.Array, hosts: pa.Array, tokens: pa.Array, chars: pa.Array
) -> Columns:
    templates, texts = {}, []
    for row_index, (source, host) in enumerate(
        zip(html.to_pylist(), hosts.to_pylist())
    ):
        if host not in templates:
            slot_chars = dict(
                zip(tokens[row_index].as_py() or (), chars[row_index].as_py() or ())
            )
            templates[host] = Template(
                set(filter(is_text_token, slot_chars)), slot_chars
            )
        blocks = Layout(Page(source)).article(templates[host])
        texts.append("\n\n".join(block.text for block in blocks))
    return {"text": texts}
