"""A quality classifier that feeds pooled random-indexing vectors to a small calibrated network."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.llm.arrays import packed, unpack_binary_column
from rainfare.llm.network import Network
from rainfare.llm.tasks import Columns, with_derived_columns
from rainfare.llm.word_vectors import POOLED_SIZE, WordVectors

MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.7


@dataclass(frozen=True)
class QualityModel:
    """A quality classifier with a fixed size of about 9 MB, small enough to send to every task."""

    vectors: WordVectors
    network: Network

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> QualityModel:
        """Train word vectors on all of ``docs`` and the network on ``labels``.

        ``labels`` has a ``doc_id`` and a ``quality`` of 0 or 1. Up to ``max_training_rows``
        labelled documents are sampled by id hash and collected to the driver as 768-byte feature
        vectors. Null labels and labels with no matching document are ignored, and multiple labels
        for one id are averaged. Unless both classes are present, every text gets the same score.
        """
        vectors = WordVectors.learn(docs)
        sampled_labels = (
            labels.groupBy("doc_id")
            .agg(F.avg("quality").alias("label"))
            .dropna()
            .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
            .orderBy(F.xxhash64("doc_id"))
            .limit(max_training_rows)
        )

        def embed_batch(texts: pa.Array) -> Columns:
            bounds = POOLED_SIZE * np.arange(len(texts) + 1)
            return {"pooled": packed(vectors.pooled(texts).ravel(), bounds)}

        labelled_docs = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        sample = (
            with_derived_columns(labelled_docs, embed_batch, "pooled binary")
            .select(F.xxhash64("doc_id", "text").alias("draw"), "pooled", "label")
            .orderBy("draw")
            .limit(max_training_rows)
            .toArrow()
        )
        inputs = unpack_binary_column(sample["pooled"], np.float32)[0].reshape(
            len(sample), POOLED_SIZE
        )
        return cls(vectors, Network.fit(inputs, sample["label"].to_numpy()))

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``score`` (probability of high quality) and ``predicted`` (1 if score >= threshold).

        The score depends only on the text. Null and blank texts pool to the zero vector and all get
        the same score. Other columns pass through unless their names collide with these two.
        """

        def score_batch(texts: pa.Array) -> Columns:
            return {"score": self.network.probabilities(self.vectors.pooled(texts))}

        scored_docs = with_derived_columns(docs, score_batch, "score double")
        return scored_docs.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )
