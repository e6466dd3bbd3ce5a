"""Find passages of evaluation benchmarks in training documents, and remove them.

The benchmark's word windows are small and go to every executor as a broadcast set; documents
are scanned where they lie, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.batches import annotate, quoted
from churnlens.llm.words import plain_words
from churnlens.session import run_folder

WINDOW_WORDS = 10
# Characters of benchmark text that one broadcast set may stand for; a larger benchmark is
# dealt into several sets, which are scanned for one after the other.
SET_CHARS = 8_000_000

SCAN_SCHEMA = ("n_words long, runs array<struct<first:int,last:int,start:int,end:int>>, "
               "items array<string>")
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class WindowSet:
    """Word windows of benchmark items, for a vectorised search with exact confirmation.

    Each item's words become windows of ``size`` words; an item with fewer words is one window.
    """

    def __init__(self, items: Iterable[tuple[str | None, str | None]], size: int = WINDOW_WORDS):
        self.word_ids: dict[bytes, int] = {}
        owners: dict[int, dict[tuple[int, ...], set[str]]] = {}
        for item_id, text in items:
            words = [self.word_ids.setdefault(w, len(self.word_ids) + 1)
                     for w in plain_words(text)]
            width = min(size, len(words))
            for i in range(len(words) - width + 1 if width else 0):
                found = owners.setdefault(width, {}).setdefault(tuple(words[i:i + width]), set())
                if item_id is not None:
                    found.add(item_id)
        self.tables = [self._table(width, found) for width, found in sorted(owners.items())]

    @staticmethod
    def _rolling(ids: np.ndarray, width: int, factor: int) -> np.ndarray:
        """A hash of each run of ``width`` ids."""
        spread = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        spread ^= spread >> np.uint64(29)
        n = len(ids) - width + 1
        total = spread[:n].copy()
        for k in range(1, width):
            total *= np.uint64(factor)
            total += spread[k:k + n]
        return total

    def _table(self, width: int, found: dict[tuple[int, ...], set[str]]) -> tuple:
        windows = np.array(list(found), dtype=np.int64)
        factor = 0xBF58476D1CE4E5B9
        while True:  # until no two windows share a hash
            keys = np.array([self._rolling(w, width, factor)[0] for w in windows])
            if len(np.unique(keys)) == len(keys):
                break
            factor += 2
        order = np.argsort(keys)
        items = list(found.values())
        return width, factor, keys[order], windows[order], [sorted(items[i]) for i in order]

    def search(self, ids: np.ndarray) -> Iterable[tuple[int, int, list[str]]]:
        """(position, width, item ids) of every window that occurs in ``ids``; 0 matches nothing."""
        for width, factor, keys, windows, items in self.tables:
            if len(ids) < width:
                continue
            hashes = self._rolling(ids, width, factor)
            places = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            at = np.flatnonzero(keys[places] == hashes)
            same = (ids[at[:, None] + np.arange(width)] == windows[places[at]]).all(axis=1)
            for i in at[same].tolist():
                yield i, width, items[places[i]]


def _score_with(windows: WindowSet):
    known = windows.word_ids.get

    def score(texts: list[str | None]) -> list:
        words = [plain_words(t) for t in texts]
        # All documents in one array, a 0 after each, so that no window spans two of them.
        ids = np.fromiter(chain.from_iterable(chain((known(w, 0) for w in ws), (0,))
                                              for ws in words), np.int64,
                          sum(map(len, words)) + len(words))
        ends = np.cumsum([len(ws) + 1 for ws in words])
        hits: dict[int, list[tuple[int, int, list[str]]]] = {}
        for at, width, items in windows.search(ids):
            doc = int(np.searchsorted(ends, at, side="right"))
            first = at - int(ends[doc]) + len(words[doc]) + 1
            hits.setdefault(doc, []).append((first, first + width - 1, items))
        runs = [_runs(texts[d], hits[d]) if d in hits else [] for d in range(len(texts))]
        found = [sorted({i for h in hits.get(d, ()) for i in h[2]}) for d in range(len(texts))]
        return [[len(ws) for ws in words], runs, found]

    return score


def _runs(text: str, hits: list[tuple[int, int, list[str]]]) -> list[dict[str, int]]:
    """Merge windows that overlap or touch, with their place in the text (end exclusive)."""
    merged: list[list[int]] = []
    for first, last, _ in sorted(hits):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(last, merged[-1][1])
        else:
            merged.append([first, last])
    spans = [m.span() for m in _WORD.finditer(text)]
    return [{"first": a, "last": b, "start": spans[a][0], "end": spans[b][1]} for a, b in merged]


def scan_benchmark(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None,
                   size: int = WINDOW_WORDS, set_chars: int = SET_CHARS) -> DataFrame:
    """Mark the words of each text that lie in a window of a benchmark item.

    ``benchmark`` has item_id and text.  Texts are lower-cased (A-Z) and cut into runs of
    digits, letters and characters beyond ASCII.  The result has one row per input row:
    ``document`` (its columns ``keep``, all by default), n_words, ``runs`` of hit words with their
    word and character positions, and ``items``, the ids found, as sorted strings.  Null and
    empty texts have no words; an item without words occurs nowhere; one without an id marks
    words but is not listed; items with one id count as one.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    sets = -(-chars // set_chars) or 1
    keep = docs.columns if keep is None else keep
    found = None
    for k in range(sets):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(sets)) == k) if sets > 1 else items
        shared = spark.sparkContext.broadcast(WindowSet(map(tuple, part.collect()), size))
        if found is None:
            found = annotate(docs.select(F.struct(*(F.col(quoted(c)) for c in keep)).alias("row"),
                                         F.col("text")),
                             SCAN_SCHEMA, lambda s=shared: _score_with(s.value),
                             keep=["row"] if sets == 1 else ["row", "text"])
        else:
            # Each further set reads what the one before has written, and adds its finds.
            path = f"{run_folder(spark, 'benchmark-scan')}/found"
            found.write.parquet(path)
            before = spark.read.parquet(path).select("document.row", "document.text", "runs",
                                                     "items")
            found = annotate(before, SCAN_SCHEMA, lambda s=shared: _score_with(s.value)).select(
                "document", "n_words",
                F.concat("document.runs", "runs").alias("runs"),
                F.array_distinct(F.concat("document.items", "items")).alias("items"))
    return found.select(F.col("document.row").alias("document"), "n_words", "runs",
                        F.array_sort("items").alias("items"))


def hit_words(runs: str = "runs"):
    """How many words lie in at least one of the runs, which may overlap."""
    return F.aggregate(
        F.array_sort(runs), F.struct(F.lit(-1).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda a, r: F.struct(
            F.greatest(a["last"], r["last"]).alias("last"),
            (a["n"] + F.greatest(F.lit(0), r["last"] - F.greatest(a["last"] + 1, r["first"]) + 1))
            .alias("n")),
        lambda a: a["n"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark window, with their columns as they were."""
    return scan_benchmark(docs, benchmark).where(F.size("items") + F.size("runs") == 0).select(
        "document.*")


def run_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document's text stands in the benchmark, and in which items."""
    found = scan_benchmark(spark.read.parquet(f"{folder}/documents.parquet"),
                           spark.read.parquet(f"{folder}/benchmark.parquet"), keep=["doc_id"])
    return found.select(
        "document.doc_id", "n_words", hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("runs") > 0).alias("contaminated"))
