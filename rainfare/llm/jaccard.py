"""Exact Jaccard similarity self-join on word shingles, and near-duplicate clustering.

Texts are lowercased (ASCII only) and split on ASCII whitespace. A document's shingle set holds the
64-bit hashes of its distinct n-grams of ``shingle_words`` words; a shorter text is one shingle. Two
documents share an edge if the Jaccard similarity of their sets is at least ``similarity``.

1. Compute each shingle's document frequency over the whole corpus (see ``blocks``).
2. Index each set by its prefix signatures (see ``signatures``). Identical sets are indexed once,
   and sets with too many unique shingles to reach the threshold are pruned.
3. Pick the most representative set for each signature as its *hub*. The sets indexed under a hub's
   signatures are its *neighbours*. Neighbourhoods are partitioned into tiles of bounded size.
4. Within each tile, verify the pairs that share a signature and pass the size filter (``reach``).
   Candidate pairs are never materialized as rows; only verified edges are.

A null or blank text has an empty set and matches nothing. Every input row counts as a document, so
rows with the same id are compared by their own texts and identical rows are duplicates of each
other. A null ``doc_id`` sorts last. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby, islice, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rainfare.llm.arrays import (
    lengths_to_bounds,
    lists,
    packed,
    concat_ranges,
    to_struct_array,
    group_sums,
)
from rainfare.llm.blocks import (
    REPLY_SCHEMA,
    DocumentBlocks,
    apply_per_group,
    unpack_replies,
    build_replies,
    build_requests,
    aggregate_shard_counts,
)
from rainfare.llm.signatures import (
    UNIQUE_LEVEL,
    frequency_levels,
    min_overlap,
    prefix_signatures,
    shingle_sets,
)
from rainfare.llm.tasks import Columns, document_key, stored, unique_column_name
from rainfare.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# Shingles are counted by shard plus 32 hash bits. A collision can only overestimate a frequency.
_COUNT_DTYPE = np.uint32
# Approximate limits on the number of sets and shingles per tile side.
_TILE_SETS, _TILE_SHINGLES = 128, 1 << 20
_LINKS_PER_BATCH = 10_000
# Bit offsets in a node id, which packs the rarity score, block id and row index within the block.
_ODDNESS_SHIFT, _BLOCK_SHIFT = 55, 27


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``component_size`` and ``is_first``.
    ``component_id`` is the smallest id in the component, including the document's own, and
    ``is_first`` is true for exactly one row per component.
    """
    return (
        _ShingleSetIndex.of(docs, shingle_words, similarity).classes().drop("document")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """Keep the first document of each component, with all its columns."""
    clusters = _ShingleSetIndex.of(docs, shingle_words, similarity).classes()
    key_col = unique_column_name(docs, "_key")
    first_keys = clusters.filter("is_first").select(F.col("document").alias(key_col))
    deduplicated = (
        docs.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(first_keys, key_col, "left_semi")
    )
    return deduplicated.drop(key_col)


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    A set is identified by its smallest ``doc_id``. The pairs have ``left_id``, ``right_id`` and
    ``similarity``; the mapping has ``doc_id`` and ``set_id``. The number of pairs is quadratic in
    the size of a near-duplicate cluster, a cost that :func:`cluster_near_duplicates` avoids.
    """
    index = _ShingleSetIndex.of(docs, shingle_words, similarity)
    probes = index.neighbours().withColumns(
        {"label": F.col("node"), "seeks": F.lit(True)}
    )
    edges = index.links(probes, spanning=False).distinct()
    set_ids = index.distinct.select(
        "node", "digest", F.col("first.document.doc_id").alias("set_id")
    )
    for endpoint in ("source", "target"):
        edges = edges.join(
            set_ids.select("node", "set_id").toDF(endpoint, f"{endpoint}_id"), endpoint
        )
    sorted_ids = F.array_sort(F.array("source_id", "target_id"))
    members = index.sets.join(set_ids.drop("node"), "digest", "left")
    return (
        edges.select(
            sorted_ids[0].alias("left_id"),
            sorted_ids[1].alias("right_id"),
            "similarity",
        ),
        members.select(
            "document.doc_id", F.coalesce("set_id", "document.doc_id").alias("set_id")
        ),
    )


@dataclass(frozen=True)
class _ShingleSetIndex:
    """The shingle ``sets`` of all documents, and the ``distinct`` sets that have signatures."""

    sets: DataFrame
    distinct: DataFrame
    threshold: Fraction

    @classmethod
    def of(cls, docs: DataFrame, width: int, similarity: float) -> _ShingleSetIndex:
        threshold = Fraction(similarity).limit_denominator(1_000_000)
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word, and the similarity must lie in (0, 1]"
            )
        corpus = DocumentBlocks.of(docs)
        requests = corpus.ask(
            partial(_build_shingle_requests, width=width, shards=corpus.count)
        )
        levels = apply_per_group(
            requests, "shard", _build_frequency_replies, REPLY_SCHEMA
        )
        schema = (
            f"document {corpus.rows.schema['document'].dataType.simpleString()}, node long, "
            "size long, digest binary, shingles binary, "
            "prefix array<struct<signature: long, reach: long>>"
        )
        build_signatures = partial(
            _build_set_signatures, width=width, threshold=threshold
        )
        sets = stored(corpus.answer(levels, build_signatures, schema))
        distinct_sets = (
            sets.filter(F.size("prefix") > 0)
            .groupBy("digest")
            .agg(
                F.min("node").alias("node"),
                F.min(F.struct("document", "node")).alias("first"),
                F.count("*").alias("copies"),
                *(F.first(name).alias(name) for name in ("size", "shingles", "prefix")),
            )
        )
        return cls(sets, stored(distinct_sets), threshold)

    def neighbours(self) -> DataFrame:
        """Return a row per ``hub`` and neighbour ``node`` (hub included), with its signatures."""
        postings = self.distinct.select("node", "size", F.inline("prefix"))
        hubs = postings.groupBy("signature").agg(
            F.min("node").alias("hub"),
            F.min("size").alias("smallest"),
            F.count("*").alias("sets"),
        )
        return stored(
            postings.join(stored(hubs.filter("sets > 1")), "signature")
            .filter("reach >= smallest")
            .groupBy("hub", "node", "size")
            .agg(F.collect_list(F.struct("signature", "reach")).alias("prefix"))
        )

    def classes(self) -> DataFrame:
        labelled = _with_component_label(
            self.distinct.drop("shingles", "prefix"), self._components()
        )
        component_stats = labelled.groupBy("label").agg(
            F.min("first").alias("leader"), F.sum("copies").alias("members")
        )
        by_digest = labelled.join(stored(component_stats), "label").select(
            "digest", "leader", "members"
        )
        return self.sets.join(by_digest, "digest", "left").select(
            "document",
            "document.doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("leader.document.doc_id", "document.doc_id").alias(
                "component_id"
            ),
            F.coalesce("members", F.lit(1)).alias("component_size"),
            (F.coalesce("leader.node", "node") == F.col("node")).alias("is_first"),
        )

    def _components(self) -> DataFrame:
        """Compute connected components without comparing sets that are already connected.

        The first pass compares neighbours with their hub, which connects a near-duplicate cluster
        in linear time. The second probes only from nodes outside a neighbourhood's largest component.
        """
        neighbours = self.neighbours()
        is_hub = F.col("node") == F.col("hub")
        hub_candidates = neighbours.withColumns(
            {"label": F.col("node"), "seeks": is_hub}
        )
        hub_edges = stored(self.links(hub_candidates))
        components = connected_components(hub_edges)

        non_hubs = stored(_with_component_label(neighbours.filter(~is_hub), components))
        multi_component_hubs = (
            non_hubs.groupBy("hub", "label")
            .count()
            .groupBy("hub")
            .agg(
                F.max_by("label", "count").alias("largest"),
                F.count("*").alias("labels"),
            )
            .filter("labels > 1")
        )
        bridge_candidates = non_hubs.join(stored(multi_component_hubs), "hub")
        bridge_edges = stored(
            self.links(
                bridge_candidates.withColumn("seeks", F.expr("label != largest"))
            )
        )
        return (
            components
            if bridge_edges.isEmpty()
            else connected_components(hub_edges.union(bridge_edges))
        )

    def links(self, neighbours: DataFrame, spanning: bool = True) -> DataFrame:
        """Return the edges (``source``, ``target``, ``similarity``) from each probe node.

        Probe nodes are flagged by ``seeks``. Each neighbourhood is a grid of tiles, with probe nodes
        hash-partitioned across the rows and all nodes across the columns. If ``spanning``, a tile
        skips pairs already connected by their ``label`` or by edges found earlier in that tile.
        """

        def count_buckets(condition: Column) -> Column:
            num_shingles = F.sum(F.when(condition, F.col("size")))
            return F.ceil(
                F.greatest(
                    F.count_if(condition) / _TILE_SETS, num_shingles / _TILE_SHINGLES
                )
            )

        grids = neighbours.groupBy("hub").agg(
            count_buckets(F.col("seeks")).alias("rows"),
            count_buckets(F.lit(True)).alias("columns"),
        )
        num_rows = F.col("rows")
        num_columns = F.col("columns")
        cell = F.col("cell")
        row, column = (
            F.pmod(F.xxhash64("node"), count) for count in (num_rows, num_columns)
        )
        column_cells = F.sequence(column, num_rows * num_columns - 1, num_columns)
        row_cells = F.sequence(row * num_columns, (row + 1) * num_columns - 1)
        cells = F.when(
            F.col("seeks"), F.array_union(column_cells, row_cells)
        ).otherwise(column_cells)
        members = (
            neighbours.join(stored(grids.filter("rows > 0")), "hub")
            .join(self.distinct.select("node", "shingles"), "node")
            .withColumn("cell", F.explode(cells))
            .select(
                F.xxhash64("hub", cell).alias("tile"),
                *(
                    "node",
                    "label",
                    "seeks",
                    "prefix.signature",
                    "prefix.reach",
                    "shingles",
                ),
                (F.col("seeks") & (F.floor(cell / num_columns) == row)).alias(
                    "seeks_here"
                ),
                (cell % num_columns == column).alias("is_sought_here"),
            )
        )
        compare = partial(_compare_tiles, threshold=self.threshold, spanning=spanning)
        tiles = members.repartition("tile").sortWithinPartitions("tile", "node")
        return tiles.mapInArrow(compare, "source long, target long, similarity double")


def _with_component_label(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("label", F.coalesce("component", "node")).drop("component")


def _build_shingle_requests(block: pa.Table, width: int, shards: int) -> Columns:
    shingles, counts = np.unique(
        shingle_sets(block["text"], width)[0], return_counts=True
    )
    return build_requests(block, shingles, counts, shards, _COUNT_DTYPE)


def _build_frequency_replies(requests: pa.Table) -> Columns:
    _, totals, inverse_indices = aggregate_shard_counts(requests, _COUNT_DTYPE)
    return build_replies(
        requests, frequency_levels(totals)[inverse_indices], _COUNT_DTYPE
    )


def _build_set_signatures(
    block: pa.Table, replies: pa.Table, width: int, threshold: Fraction
) -> Columns:
    """Build one row per document. Sets that cannot match get empty shingles and an empty prefix."""
    shingles, bounds = shingle_sets(block["text"], width)
    levels = unpack_replies(replies, np.uint8)[
        np.unique(shingles, return_inverse=True)[1]
    ]
    sizes = np.diff(bounds)
    can_match = group_sums(levels != UNIQUE_LEVEL, bounds) >= np.maximum(
        min_overlap(sizes, threshold), 1
    )

    nodes = block["block"][0].as_py() << _BLOCK_SHIFT | np.arange(len(sizes))
    prefixes = [(shingles[:0], sizes[:0])]
    prefix_lengths = np.zeros_like(sizes)
    for row in np.flatnonzero(can_match):
        doc_slice = slice(bounds[row], bounds[row + 1])
        prefixes.append(
            prefix_signatures(shingles[doc_slice], levels[doc_slice], threshold)
        )
        prefix_lengths[row] = len(prefixes[-1][0])
        nodes[row] |= _rarity_score(levels[doc_slice]) << _ODDNESS_SHIFT
    signatures, size_limits = map(np.concatenate, zip(*prefixes))
    entries = to_struct_array(signature=signatures.view(np.int64), reach=size_limits)
    return {
        "document": block["document"].combine_chunks(),
        "node": nodes,
        "size": sizes,
        "digest": [
            xxh3_128_digest(shingles[start:stop]) for start, stop in pairwise(bounds)
        ],
        "shingles": packed(
            shingles[np.repeat(can_match, sizes)], lengths_to_bounds(sizes * can_match)
        ),
        "prefix": lists(entries, lengths_to_bounds(prefix_lengths)),
    }


def _rarity_score(levels: np.ndarray) -> int:
    """Score a set from 0 to 255 by its share of shingles far rarer than its median.

    Such shingles typically come from the edits in a near duplicate.
    """
    median_level = int(np.sort(levels)[len(levels) // 2])
    num_rare = int(np.count_nonzero(levels <= max(median_level - 2, UNIQUE_LEVEL)))
    return min(-(-1024 * num_rare // len(levels)), 255)


class _TileMember(NamedTuple):
    """A shingle set assigned to a tile."""

    tile: int
    node: int
    label: int
    seeks: bool
    signature: np.ndarray
    reach: np.ndarray
    shingles: bytes
    seeks_here: bool
    is_sought_here: bool


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, spanning: bool
) -> Iterator[pa.RecordBatch]:
    def iter_members() -> Iterator[_TileMember]:
        for batch in batches:
            columns = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in _TileMember._fields
            )
            yield from map(_TileMember, *columns)

    tiles = (list(tile) for _, tile in groupby(iter_members(), attrgetter("tile")))
    edges = (
        edge for tile in tiles for edge in _find_tile_links(tile, threshold, spanning)
    )
    while batch := list(islice(edges, _LINKS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch)


def _find_tile_links(
    tile: list[_TileMember], threshold: Fraction, spanning: bool
) -> Iterator[dict]:
    """Look up each probe node in the tile's signature index and verify the candidate pairs."""
    sets = [np.frombuffer(member.shingles, np.uint64) for member in tile]
    _, nodes, labels, is_probe, signatures, size_limits, _, _, is_target = zip(*tile)
    nodes, labels, is_probe, is_target = map(
        np.array, (nodes, labels, is_probe, is_target)
    )
    sizes = np.array([len(shingles) for shingles in sets])
    set_indices = np.repeat(
        np.arange(len(tile)), [len(prefix) for prefix in signatures]
    )
    signatures, size_limits = np.concatenate(signatures), np.concatenate(size_limits)
    order = np.argsort(signatures)
    signatures, size_limits, set_indices = (
        signatures[order],
        size_limits[order],
        set_indices[order],
    )

    for i, (member, shingles) in enumerate(zip(tile, sets)):
        if not member.seeks_here:
            continue
        starts = signatures.searchsorted(member.signature, "left")
        stops = signatures.searchsorted(member.signature, "right")
        hits = concat_ranges(starts, stops - starts)
        within_limit = sizes[set_indices[hits]] <= np.repeat(
            member.reach, stops - starts
        )
        candidates = np.unique(
            set_indices[hits][within_limit & (len(shingles) <= size_limits[hits])]
        )
        # Compare two probe nodes only once, from the one with the lower id.
        for j in candidates[
            is_target[candidates]
            & (~is_probe[candidates] | (nodes[candidates] > member.node))
        ]:
            if labels[j] == labels[i]:
                continue
            nearest = shingles.take(shingles.searchsorted(sets[j]), mode="clip")
            overlap = int(np.count_nonzero(nearest == sets[j]))
            union_size = len(shingles) + len(sets[j]) - overlap
            if overlap * threshold.denominator >= union_size * threshold.numerator:
                yield {
                    "source": member.node,
                    "target": nodes[j],
                    "similarity": overlap / union_size,
                }
                if spanning:
                    labels[labels == labels[j]] = labels[i]
