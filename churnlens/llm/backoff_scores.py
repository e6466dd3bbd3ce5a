"""Score texts by a two-token language model with stupid backoff, counted over the whole corpus.

A token after another scores the share of the first one's occurrences that it follows, if the pair
occurs at least twice, else 0.4 times its own share of all tokens.  Single tokens and pairs of very
frequent tokens have tables of fixed size, which go to every task.  All other pairs are dealt out
by hash: each bucket counts its pairs and sends every document what they add to its score.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.batches import annotate
from churnlens.llm.sequence_packing import VOCABULARY_FILE, WordTokens
from churnlens.llm.shingle_sets import mixed
from churnlens.session import run_folder

BACKOFF = 0.4
FEWEST_PAIRS = 2
# Token ids are 16-bit numbers; the last one stands before each text.
TOKENS = 1 << 16
START = TOKENS - 1
# A token with at least this share of all tokens is frequent: there are at most 512 of them.
FREQUENT_SHARE = 1 / 512
# Documents and tokens of one block, and tokens whose pairs meet in one bucket, on average.
BLOCK_DOCUMENTS = 4096
BLOCK_TOKENS = 2_000_000
BUCKET_TOKENS = 2_000_000


def write_tokens(docs: DataFrame, vocabulary: str, path: str) -> None:
    """Write each document's token ids as 16-bit numbers; none for a null or empty text."""
    with open(vocabulary, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def scorer():
        words = WordTokens(ranks.value)
        return lambda texts: [[np.frombuffer(words.text_ids(t or ""), np.uint32)
                               .astype(np.uint16).tobytes() for t in texts]]

    (annotate(docs, "tokens binary", scorer, keep=["doc_id"]).select("document.doc_id", "tokens")
     .write.option("compression", "zstd").parquet(path))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(ids, lengths, previous, next token, document in block) of groups of documents."""
    for batch in batches:
        at = 0
        sizes = np.array([len(x.as_buffer()) // 2 for x in batch.column(1)], np.int64)
        while at < len(sizes):
            total = np.cumsum(sizes[at:at + BLOCK_DOCUMENTS])
            end = at + max(1, int(np.searchsorted(total, BLOCK_TOKENS, side="right")))
            part, lengths = batch.slice(at, end - at), sizes[at:end]
            after = np.frombuffer(b"".join(x.as_buffer() for x in part.column(1)), np.uint16)
            before = np.roll(after, 1)
            starts = (np.cumsum(lengths) - lengths)[lengths > 0]
            before[starts] = START
            yield part.column(0), lengths, before, after, np.repeat(np.arange(len(lengths)), lengths)
            at = end


def _summed(tokens: DataFrame, counter, size: int) -> np.ndarray:
    """Sum an array of ``size`` counts, which ``counter`` makes of each block, over all blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for _, _, before, after, _ in _blocks(batches):
            total += counter(before, after)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])],
                                         names=["place", "n"])

    counts = np.zeros(size, np.int64)
    rows = tokens.mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n")).toPandas()
    counts[rows.iloc[:, 0].to_numpy(np.int64)] = rows.iloc[:, 1].to_numpy(np.int64)
    return counts


class PairModel:
    """Counts of single tokens, and of pairs of frequent ones."""

    def __init__(self, tokens: DataFrame):
        self.counts = _summed(tokens, lambda before, after: np.bincount(after, minlength=TOKENS)
                              + np.bincount(before[before == START], minlength=TOKENS), TOKENS)
        self.total = int(self.counts[:START].sum())
        frequent = np.flatnonzero(self.counts[:START] >= max(1, self.total * FREQUENT_SHARE))
        self.rank = np.full(TOKENS, -1, np.int64)
        self.rank[frequent] = np.arange(len(frequent))
        self.frequent, rank = len(frequent), self.rank

        def pairs(before: np.ndarray, after: np.ndarray) -> np.ndarray:
            both = (rank[before] >= 0) & (rank[after] >= 0)
            return np.bincount(rank[before[both]] * len(frequent) + rank[after[both]],
                               minlength=len(frequent) ** 2)
        self.pairs = _summed(tokens, pairs, max(1, len(frequent) ** 2))

    def alone(self, after: np.ndarray) -> np.ndarray:
        """Log score of tokens whose pair is unknown."""
        return np.log(BACKOFF * self.counts[after] / max(1, self.total))

    def gain(self, before: np.ndarray, after: np.ndarray, n: np.ndarray) -> np.ndarray:
        """What pairs with ``n`` occurrences add to that."""
        known = n >= FEWEST_PAIRS
        return np.where(known, np.log(np.maximum(n, 1) / self.counts[before])
                        - self.alone(after), 0.0)


PARTS_SCHEMA = ("bucket int, block long, ids array<long>, lengths array<long>, keys binary, "
                "repeats binary, documents binary, sums binary")


def _part(**values) -> dict:
    return {name: values.get(name) for name in
            ("bucket", "block", "ids", "lengths", "keys", "repeats", "documents", "sums")}


def score_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Each document's n_tokens, log_score (the sum over its tokens) and mean_log_score.

    ``docs`` has doc_id (a whole number) and text.  A text without tokens has a log_score of 0 and
    no mean.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "backoff-scores")
    write_tokens(docs, vocabulary, f"{folder}/tokens")
    tokens = spark.read.parquet(f"{folder}/tokens")
    model = PairModel(tokens)
    shared = spark.sparkContext.broadcast(model)
    buckets = -(-model.total // BUCKET_TOKENS) or 1
    schema = pa.schema([("bucket", pa.int32()), ("block", pa.int64()),
                        ("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                        *((n, pa.binary()) for n in ("keys", "repeats", "documents", "sums"))])

    def first_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per block: its documents with their scores from tables of fixed size."""
        from pyspark import TaskContext

        model, block = shared.value, TaskContext.get().partitionId() << 32
        for ids, lengths, before, after, document in _blocks(batches):
            rank_a, rank_b = model.rank[before], model.rank[after]
            both = (rank_a >= 0) & (rank_b >= 0)
            scores = model.alone(after)
            n = model.pairs[rank_a[both] * model.frequent + rank_b[both]]
            scores[both] += model.gain(before[both], after[both], n)
            sums = np.bincount(document, weights=scores, minlength=len(lengths))
            yield pa.RecordBatch.from_pylist([_part(block=block, ids=ids.to_pylist(), lengths=lengths.tolist(),
                                                    sums=sums.tobytes())], schema)
            block += 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per block: its other pairs by bucket.  Blocks are numbered as above."""
        from pyspark import TaskContext

        model, block = shared.value, TaskContext.get().partitionId() << 32
        for _, lengths, before, after, document in _blocks(batches):
            rows = []
            both = (model.rank[before] >= 0) & (model.rank[after] >= 0)
            keys = (before[~both].astype(np.uint32) << np.uint32(16)) | after[~both]
            place = (mixed(keys.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
            order = np.lexsort((keys, place))
            keys, place, document = keys[order], place[order], document[~both][order]
            ends = np.searchsorted(place, np.arange(buckets + 1))
            for b in range(buckets):
                if ends[b] < ends[b + 1]:
                    part = slice(ends[b], ends[b + 1])
                    one, repeats = np.unique(keys[part], return_counts=True)
                    rows.append(_part(bucket=b, block=block, keys=one.tobytes(),
                                      repeats=repeats.astype(np.uint32).tobytes(),
                                      documents=document[part].astype(np.uint16).tobytes()))
            yield pa.RecordBatch.from_pylist(rows, schema)
            block += 1

    def count(table: pa.Table) -> pa.Table:
        """Count a bucket's pairs, and sum their gains for each document of each block."""
        model = shared.value
        keys = [np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("keys")]
        repeats = [np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("repeats")]
        pairs, where = np.unique(np.concatenate(keys), return_inverse=True)
        n = np.bincount(where, weights=np.concatenate(repeats)).astype(np.int64)
        gains = model.gain((pairs >> np.uint32(16)).astype(np.int64),
                           (pairs & np.uint32(0xFFFF)).astype(np.int64), n)[where]
        rows, at = [], 0
        for block, own, times, documents in zip(table.column("block").to_pylist(), keys, repeats,
                                                table.column("documents")):
            documents = np.frombuffer(documents.as_buffer(), np.uint16)
            sums = np.bincount(documents, weights=np.repeat(gains[at:at + len(own)], times))
            some = np.flatnonzero(sums)
            rows.append({"block": block, "documents": some.astype(np.uint16).tobytes(),
                         "sums": sums[some].astype(np.float32).tobytes()})
            at += len(own)
        return pa.Table.from_pylist(rows, pa.schema([schema.field(n) for n in
                                                     ("block", "documents", "sums")]))

    gains = (tokens.mapInArrow(deal, PARTS_SCHEMA).select("bucket", "block", "keys", "repeats", "documents")
             .groupBy("bucket").applyInArrow(count, "block long, documents binary, sums binary"))
    first = tokens.mapInArrow(first_scores, PARTS_SCHEMA).select("block", "ids", "lengths", "documents", "sums")

    def add(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        base = next(r for r in rows if r["ids"] is not None)
        scores = np.frombuffer(base["sums"]).copy()
        for row in rows:
            if row["documents"] is not None:
                scores[np.frombuffer(row["documents"], np.uint16)] += np.frombuffer(
                    row["sums"], np.float32)
        return pa.table({"doc_id": pa.array(base["ids"], pa.int64()),
                         "n_tokens": pa.array(base["lengths"], pa.int64()),
                         "log_score": pa.array(scores)})

    scored = first.unionByName(gains, allowMissingColumns=True).groupBy("block").applyInArrow(
        add, "doc_id long, n_tokens long, log_score double")
    return scored.withColumn("mean_log_score", F.try_divide("log_score", "n_tokens"))


def run_backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How usual each document's token pairs are in the whole corpus."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"),
                       vocabulary)
