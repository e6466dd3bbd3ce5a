"""Hard negatives for contrastive training: vectors of other labels that are nearly, but not quite, as
similar to an anchor as its positives are."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.cover_tree import CoverTree
from churnlens.llm.vectors import matrix, whole_vectors
from churnlens.session import run_folder

POSITIVES = 5
NEGATIVES = 3
# A negative's product with the anchor, as percentages of the positive's.
WINDOW = (50, 95)
# Vectors in one tree at most, about: a task holds one tree at a time, and every anchor is sent to
# each tree once.
TREE_VECTORS = 2 ** 19
# Anchors that look through a tree together.
TOGETHER = 256


def _best_in_trees(candidates: DataFrame, asks: DataFrame, trees: int, same_label: bool,
                   k: int) -> DataFrame:
    """(anchor_id, rank, other_id, score): each tree's ``k`` largest products for every ask.

    ``asks`` has anchor_id, label, vector and positives, the products that windows are made from, of
    which ``rank`` is the number; null asks for the largest products of all.  Candidates are dealt
    over the trees by their ids, so no label or group of copies lands in one task.
    """
    tree = F.pmod(F.xxhash64("vec_id"), F.lit(trees)).cast("int")
    rows = candidates.select(tree.alias("tree"), F.lit(False).alias("asks"), F.col("vec_id").alias("id"),
                             "label", "vector", F.lit(None).cast("array<long>").alias("positives"))
    rows = rows.union(asks.select(F.explode(F.sequence(F.lit(0), F.lit(trees - 1))), F.lit(True),
                                  "anchor_id", "label", "vector", "positives"))

    def answers(grown: CoverTree, part: pa.RecordBatch) -> pa.RecordBatch:
        ids, labels = (part.column(c).to_numpy() for c in ("id", "label"))
        positives = part.column("positives").to_pylist()
        width = max(len(p) if p else 1 for p in positives)
        # An empty window where an ask has fewer positives than others.
        low, high = np.full((len(ids), width), np.inf), np.full((len(ids), width), -np.inf)
        for row, scores in enumerate(positives):
            if scores is None:
                low[row, 0], high[row, 0] = -np.inf, np.inf
            for place, score in enumerate(scores or ()):
                low[row, place] = -(-WINDOW[0] * score // 100)
                high[row, place] = WINDOW[1] * score // 100
        query, window, other, score = grown.search(matrix(part.column("vector")), labels, ids, same_label,
                                                   low, high, k)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[query]), pa.array(window + 1), pa.array(other), pa.array(score)],
            names=["anchor_id", "rank", "other_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The candidates of a tree come first, then the asks, and then the next tree.
        at, grown, gathered = None, None, []
        for batch in batches:
            trees_of, is_ask = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("tree", "asks"))
            edges = np.flatnonzero((trees_of[1:] != trees_of[:-1]) | (is_ask[1:] != is_ask[:-1])) + 1
            for start, end in zip([0, *edges], [*edges, batch.num_rows]):
                if start == end:
                    continue
                if trees_of[start] != at:
                    at, grown, gathered = trees_of[start], None, []
                part = batch.slice(start, end - start)
                if not is_ask[start]:
                    gathered.append((part.column("id").to_numpy(), part.column("label").to_numpy(),
                                     matrix(part.column("vector"))))
                    continue
                if gathered:
                    grown, gathered = CoverTree(*map(np.concatenate, zip(*gathered))), []
                for first in range(0, part.num_rows if grown else 0, TOGETHER):
                    yield answers(grown, part.slice(first, TOGETHER))

    return (rows.repartition("tree").sortWithinPartitions("tree", "asks")
            .mapInArrow(run, "anchor_id long, rank long, other_id long, score long"))


def _first(rows: DataFrame, by: list[str], k: int) -> DataFrame:
    """The ``k`` rows with the highest scores of each group, numbered in ``place``."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "other_id")
    return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = POSITIVES,
                        negatives: int = NEGATIVES) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``is_anchor`` chooses the anchors by ``vec_id`` and ``label``.  Scores are inner products of vectors
    as whole numbers; of equal ones, the smaller id comes first.  An anchor's positives are its best
    other rows of the same label.  For each, the best rows of other labels are returned whose scores lie
    between 50 and 95 percent of the positive's.

    Rows without a label and unusable vectors (see ``whole_vectors``) take no part.  Rows that share an
    id with the anchor are never its positives or negatives; of several anchors with one id the first,
    by label and vector, counts.  Anchors without positives or negatives give no rows.
    """
    spark = embeddings.sparkSession
    folder = run_folder(spark, "hard-negatives")

    def stored(name: str, frame: DataFrame) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    candidates = stored("vectors", whole_vectors(embeddings).where("label is not null"))
    trees = max(math.ceil(candidates.count() / TREE_VECTORS), 2 * spark.sparkContext.defaultParallelism)
    anchors = (candidates.where(is_anchor).groupBy(F.col("vec_id").alias("anchor_id"))
               .agg(F.min(F.struct("label", "vector")).alias("row")).select("anchor_id", "row.*"))
    every = anchors.withColumn("positives", F.lit(None).cast("array<long>"))
    found = stored("positives", _first(
        _best_in_trees(candidates, every, trees, True, positives), ["anchor_id"], positives)
        .select("anchor_id", F.col("place").alias("rank"), F.col("other_id").alias("positive_id"),
                F.col("score").alias("positive_score")))
    asks = anchors.join(found.groupBy("anchor_id").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("rank", "positive_score"))),
        lambda p: p.positive_score).alias("positives")), "anchor_id")
    best = _first(_best_in_trees(candidates, asks, trees, False, negatives), ["anchor_id", "rank"], negatives)
    return best.join(found, ["anchor_id", "rank"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("other_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
