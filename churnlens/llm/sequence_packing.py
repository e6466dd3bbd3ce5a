"""Pack tokenised documents into as few training sequences as possible, by best fit in rounds.

Documents longer than a sequence are cut; everything else stays whole.  Packing runs in rounds
over all open documents and sequences at once: both are dealt into parts and sorted by size, every
document looks for the smallest gap that holds it, documents that want the same gap are told apart
by their rank, the gaps shrink, and what is left is dealt anew in the next round.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from base64 import b64decode

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.batches import annotate
from churnlens.session import run_folder

SEQUENCE_TOKENS = 2048
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 0
# How the vocabulary's tokenizer cuts text before it merges bytes.
PIECE_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
# Words whose token ids a task remembers; the memory is emptied when it is full.
REMEMBERED_WORDS = 400_000
# Documents and gaps are dealt by hash into parts of about this many rows, each sorted and matched by
# one task.
PART_ROWS = 250_000
# A round places documents over half the length of the longest one left.  Once all are shorter than
# this, they go together.
SHORT = 64

PIECES_SCHEMA = "pieces array<struct<start:long,length:long,ids_crc32:long>>"


class WordTokens(dict):
    """Token ids of a blank-led word, as little-endian 32-bit numbers, worked out on first use.

    ``added`` has the ids of tokens that stand for a whole string, such as an end-of-text mark.
    """

    def __init__(self, ranks: bytes, added: dict[str, int] | None = None):
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        self._encode = tiktoken.Encoding(
            "vocabulary", pat_str=PIECE_PATTERN, special_tokens={},
            mergeable_ranks={b64decode(token): int(rank) for token, rank in pairs}).encode_ordinary
        self._added = {token: array("I", [i]).tobytes() for token, i in (added or {}).items()}
        # Of two that start at one place, the longer counts.
        longest_first = sorted(self._added, key=len, reverse=True)
        self._marks = re.compile(f"({'|'.join(map(re.escape, longest_first))})")

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self[word] = array("I", self._encode(word)).tobytes()
        return ids

    def text_ids(self, text: str) -> bytes:
        """The text's ids.  Added tokens are taken out first; what stands between them is encoded as
        if each part were a text of its own."""
        if not any(token in text for token in self._added):
            return self._plain_ids(text)
        return b"".join([self._added[part] if i % 2 else self._plain_ids(part)
                         for i, part in enumerate(self._marks.split(text))])

    def _plain_ids(self, text: str) -> bytes:
        """No token spans the place before a single blank, so words stand alone.  That does not hold
        after another blank or a no-break space; such a text is encoded as a whole."""
        if "  " in text or "\xa0 " in text:
            return array("I", self._encode(text)).tobytes()
        first, *rest = text.split(" ")
        return self[first] + b"".join([self[" " + w] for w in rest]) if text else b""


def added_tokens(vocabulary: str) -> dict[str, int]:
    """The added tokens in the tokenizer file (.json) beside a file of byte-pair ranks."""
    with open(os.path.splitext(vocabulary)[0] + ".json", encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def cut_pieces(ids: bytes, size: int) -> list[dict[str, int]]:
    """Pieces of at most ``size`` ids, all but the first exactly as long."""
    n = len(ids) // 4
    cuts = [0, *range(n % size or min(n, size), n + 1, size)]
    return [{"start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a:4 * b])}
            for a, b in zip(cuts, cuts[1:])]


def tokenize_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS,
                    keep: list[str] | None = None) -> DataFrame:
    """Each document's token ids and an end mark, cut into pieces that fit a sequence.

    Returns ``document`` (the columns ``keep``) and ``pieces``, in order.  ``vocabulary`` names a
    local file of byte-pair ranks, read once by the driver, as is the tokenizer file beside it.  A
    null or empty text has one piece: the end mark.
    """
    with open(vocabulary, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    added = added_tokens(vocabulary)
    end = array("I", [END_OF_DOCUMENT]).tobytes()

    def scorer():
        words = WordTokens(ranks.value, added)
        return lambda texts: [[cut_pieces(words.text_ids(t or "") + end, size) for t in texts]]

    return annotate(docs, PIECES_SCHEMA, scorer, keep=keep)


def match_round(units: DataFrame) -> DataFrame:
    """Give each document (kind 1) the smallest gap (kind 0) of its size or more left in its part.

    Sorted by falling size, gaps open and documents close them, like brackets.  A gap's level is
    the number of gaps open with it, and a document closes the level of the latest gap: the
    smallest that holds it.  Documents on level 0 find no gap.  Takes part, kind, id, slot and
    size.  Returns kind, id, size (of a gap, what is left over all its slots, if anything) and
    sequence_id, the gap that a document got.  A part's rows are shuffled to one task, once.
    """
    order = Window.partitionBy("part").orderBy(F.desc("size"), "kind", "id", "slot")
    change = F.when(F.col("kind") == 0, 1).otherwise(-1)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    levels = (units
              .withColumn("sum", F.sum(change).over(order.rowsBetween(
                  Window.unboundedPreceding, Window.currentRow)))
              # Documents beyond the gaps before them find none, and close none.
              .withColumn("low", F.least(F.lit(0), F.coalesce(F.min("sum").over(earlier), F.lit(0))))
              .withColumn("level", F.col("sum") - F.col("low") + F.col("kind")))
    on_level = Window.partitionBy("part", "level").orderBy(F.desc("size"), "kind")
    near = F.struct("kind", "id", "size")
    after, before = F.lead(near).over(on_level), F.lag(near).over(on_level)
    mate = (F.when((F.col("kind") == 0) & (after["kind"] == 1), after)
            .when((F.col("kind") == 1) & (before["kind"] == 0), before))
    matched = levels.withColumn("mate", mate).groupBy("part", "kind", "id").agg(
        F.sum("size").alias("size"), F.sum("mate.size").alias("used"), F.max("mate.id").alias("mate"))
    left = F.when(F.col("kind") == 0, F.col("size") - F.coalesce("used", F.lit(0)))
    return matched.select("kind", "id", F.coalesce(left, "size").alias("size"),
                          F.when(F.col("kind") == 1, F.col("mate")).alias("sequence_id")
                          ).where("size > 0")


def _slots(gaps: DataFrame, longest: int, most: int) -> DataFrame:
    """Offer a gap once for each of the longest documents it could hold, ``most`` times at most.

    The last slot takes what an even division leaves over.
    """
    offers = F.least(F.greatest(F.floor(F.col("size") / longest), F.lit(1)), F.lit(most))
    slots = gaps.select("id", "size", offers.cast("int").alias("offers")).withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.col("offers") - 1)))
    even = F.floor(F.col("size") / F.col("offers")).cast("long")
    last = F.col("size") - even * (F.col("offers") - 1)
    return slots.select(F.lit(0).alias("kind"), "id", "slot",
                        F.when(F.col("slot") == F.col("offers") - 1, last).otherwise(even)
                        .alias("size"))


def best_fit(items: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign ``items`` (id, length; 1 <= length <= size, ids unique and not negative) to sequences.

    Returns id and sequence_id.  Items over half a sequence open one each.  Then rounds place the
    longer half of what is left, and open new sequences only for what the gaps can't take.  Each
    round is written to the shared folder, so a lost executor costs a part of one round.  Only
    counts by size reach the driver, at most 2 * size rows.
    """
    spark = items.sparkSession
    folder = run_folder(spark, "packing")
    open_end = F.lit(None).cast("long").alias("sequence_id")
    length = F.col("length").cast("long")
    large = items.where(length * 2 > size)
    state = (items.where(length * 2 <= size)
             .select(F.lit(1).alias("kind"), "id", length.alias("size"), open_end)
             .union(large.where(length < size)
                    .select(F.lit(0), "id", F.lit(size) - length, open_end)))
    written, opened = [], 0
    while True:
        written.append(f"{folder}/round-{len(written)}")
        state.write.parquet(written[-1])
        last = spark.read.parquet(written[-1]).where("sequence_id is null")
        counts = last.groupBy("kind", "size").count().collect()
        documents = {r["size"]: r["count"] for r in counts if r["kind"] == 1}
        if not documents:
            break
        longest = max(documents)
        floor = longest // 2 if longest >= SHORT else 0
        now = {s: n for s, n in documents.items() if s > floor}
        room = {r["size"]: r["count"] for r in counts if r["kind"] == 0 and r["size"] >= min(now)}
        # New sequences: for tokens beyond all room, and for documents longer than any gap.
        beyond = max(sum(s * n for s, n in now.items()) - sum(s * n for s, n in room.items()),
                     sum(s * n for s, n in now.items() if s > max(room, default=0)))
        fresh = max(0, -(-beyond // size))
        new = spark.range(opened, opened + fresh).select(
            (-F.col("id") - 1).alias("id"), F.lit(size).cast("long").alias("size"))
        opened += fresh
        waiting, gaps = sum(now.values()), sum(room.values()) + fresh
        most = 2 * -(-waiting // max(1, gaps))
        turn = F.col("size") >= F.when(F.col("kind") == 0, min(now)).otherwise(floor + 1)
        units = _slots(last.where(turn & (F.col("kind") == 0)).select("id", "size").union(new),
                       longest, most).union(
            last.where(turn & (F.col("kind") == 1)).select("kind", "id", F.lit(0), "size"))
        # Each round deals anew, so what found no mate in one part meets others.
        parts = -(-(waiting + gaps * most) // PART_ROWS)
        part = F.pmod(F.xxhash64("id", F.lit(len(written))), F.lit(parts))
        state = match_round(units.withColumn("part", part)).union(last.where(~turn))
    placed = spark.read.parquet(*written).where("sequence_id is not null")
    return large.select("id", F.col("id").alias("sequence_id")).union(
        placed.select("id", "sequence_id"))


def pack_documents(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS,
                   keep: list[str] | None = None) -> DataFrame:
    """Tokenise documents and give every piece its place in a sequence.

    One row per piece: ``document`` (the columns ``keep``), piece, start (its document's ids
    before it), length, ids_crc32, sequence_id and offset.
    """
    spark = docs.sparkSession
    path = f"{run_folder(spark, 'pieces')}/pieces"
    (tokenize_pieces(docs, vocabulary, size, keep)
     .select("document", F.posexplode("pieces").alias("piece", "part"))
     .select(F.monotonically_increasing_id().alias("id"), "document", "piece", "part.*")
     .write.parquet(path))
    pieces = spark.read.parquet(path)
    full = F.col("length") == size
    alone = pieces.where(full).withColumn("sequence_id", F.col("id")).withColumn(
        "offset", F.lit(0).cast("long"))
    shared = pieces.where(~full)
    before = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "id")
              .rowsBetween(Window.unboundedPreceding, -1))
    shared = shared.join(best_fit(shared.select("id", "length"), size), "id").withColumn(
        "offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
    return alone.unionByName(shared).select("document", "piece", "start", "length", "ids_crc32",
                                            "sequence_id", "offset")


def run_packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return pack_documents(docs, vocabulary, keep=["doc_id"]).select("document.doc_id", "piece",
        "start", "length", "ids_crc32", "sequence_id", "offset")
