"""Link documents whose sets of five-word runs are similar, and find the groups they form."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.batches import annotate, quoted
from churnlens.llm.shingle_sets import SIMILAR, WordHashes, shingle_set, signatures, similar
from churnlens.llm.words import spaced_words
from churnlens.session import run_folder

# Rounds in which the members of each signature are compared with one of them.
PIVOT_ROUNDS = 2
# Bits of the sketch that rules out most pairs without their sets.
SKETCH_BITS = 1024
# Sketches compared with each other at once.
BLOCK = 512
# About as many members of a signature are in one part; a task compares two parts at once.
PART_MEMBERS = 2048


def write_sets(docs: DataFrame, path: str, id_column: str = "doc_id", keep: Sequence[str] = ()) -> None:
    """Write each text's set: doc_id, the columns ``keep``, a row number, n_shingles, node (a hash of the set, null if
    it is empty) and its shingles as sorted 32-bit numbers, which differ from the full hashes'
    count by one in about n * n / 2 ** 33 sets of n."""
    def scorer():
        hashes = WordHashes()

        def score(texts: list[str | None]) -> list:
            sets = [shingle_set(spaced_words(t), hashes) for t in texts]
            nodes = [xxhash.xxh3_64_intdigest(s.tobytes()) - 2**63 if len(s) else None
                     for s in sets]
            return [list(map(len, sets)), nodes,
                    [np.unique((s >> np.uint64(32)).astype(np.uint32)).tobytes() for s in sets]]
        return score

    (annotate(docs, "n_shingles long, node long, shingles binary", scorer, keep=[id_column, *keep])
     .select(F.col(f"document.{id_column}").alias("doc_id"), *(f"document.{c}" for c in keep),
             F.monotonically_increasing_id().alias("row"), "n_shingles", "node", "shingles")
     .write.parquet(path))


def _numbers(shingles: bytes) -> np.ndarray:
    return np.frombuffer(shingles, np.uint32).astype(np.uint64)


def shared_signatures(sets: DataFrame) -> DataFrame:
    """(signature, node) of all signatures that at least two different sets have.

    Copies of a set give rows once in a task.  The rows are shuffled and sorted once, and a task
    then only compares neighbours, however many rows a signature has.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                nodes, found = [], []
                for node, shingles in zip(batch.column(0)[at:at + 2000].to_pylist(),
                                          batch.column(1)[at:at + 2000]):
                    if node not in seen:
                        seen.add(node)
                        nodes.append(node)
                        found.append(signatures(_numbers(shingles.as_py())))
                if len(seen) > 1_000_000:
                    seen.clear()
                if nodes:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(found).view(np.int64)),
                         pa.array(np.repeat(np.array(nodes), list(map(len, found))))],
                        names=["signature", "node"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last row so far, and whether it has been passed on.
        last, passed = np.empty((0, 2), np.int64), False
        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            rows = np.concatenate([last, rows])
            new = np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)])
            first_passed = passed and bool(len(last))
            rows = rows[new]
            same = rows[1:, 0] == rows[:-1, 0]
            keep = np.concatenate([same, [False]]) | np.concatenate([[False], same])
            if len(rows):
                last, passed = rows[-1:], bool(keep[-1]) or (first_passed and len(rows) == 1)
                keep[0] &= not first_passed
            rows = rows[keep]
            yield pa.RecordBatch.from_arrays([pa.array(rows[:, 0]), pa.array(rows[:, 1])],
                                             names=["signature", "node"])

    schema = "signature long, node long"
    return (sets.where("node is not null").select("node", "shingles").mapInArrow(sign, schema)
            .repartition("signature").sortWithinPartitions("signature", "node")
            .mapInArrow(neighbours, schema))


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of nodes whose sets are similar indeed.  ``sets`` has each node
    once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [similar(_numbers(x.as_py()), _numbers(y.as_py()))
                    for x, y in zip(batch.column(2), batch.column(3))]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    sides = pairs
    for side in "ab":
        sides = sides.join(sets.select(F.col("node").alias(side),
                                       F.col("shingles").alias(f"set_{side}")), side)
    return sides.select("a", "b", "set_a", "set_b").mapInArrow(run, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each linked node reaches over ``links`` (a, b).

    Alternates two steps until nothing changes: each node ties its larger neighbours, then its
    smaller ones, to the smallest of them.  The number of steps grows with the logarithm of the
    longest chain.  Every step is written to the shared folder, which keeps plans short and
    survives lost executors.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")

    def tied(edges: DataFrame, larger: bool) -> DataFrame:
        # u is the node at work, v a neighbour.
        seen = edges.union(edges.select("v", "u")) if larger else edges
        least = seen.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"))
        joined = seen.join(least, "u")
        if larger:
            return (joined.where("v > u and v <> least")
                    .select(F.col("v").alias("u"), F.col("least").alias("v")))
        return (joined.select("v", "least").union(least.select("u", "least"))
                .where("v <> least").toDF("u", "v"))

    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"),
                                         F.least("a", "b").alias("v"))
    before = None
    for step in itertools.count():
        edges.distinct().write.parquet(f"{folder}/{step}")
        edges = spark.read.parquet(f"{folder}/{step}")
        state = edges.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        edges = tied(tied(edges, larger=True), larger=False)


def _labelled(members: DataFrame, found: DataFrame) -> DataFrame:
    """Members of signatures that more than one component shares, with their components."""
    named = members.join(found, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    mixed = (named.groupBy("signature")
             .agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low <> high").select("signature"))
    return named.join(mixed, "signature", "left_semi")


def pivot_pairs(labelled: DataFrame, turn: int) -> DataFrame:
    """Compare each signature's members with one of them, another in every turn.

    Of the pairs of one member that join different components, the one with most common
    signatures stays: the other pairs are left to later turns.
    """
    pivots = labelled.groupBy("signature").agg(F.min(F.struct(
        F.xxhash64("node", F.lit(turn)).alias("order"), "node", "component")).alias("pivot"))
    pairs = (labelled.join(pivots, "signature")
             .where(F.col("component") != F.col("pivot.component"))
             .groupBy("node", F.col("pivot.node").alias("other")).agg(F.count("*").alias("n")))
    return (pairs.groupBy("node").agg(F.max(F.struct("n", "other")).alias("best"))
            .select(F.least("node", "best.other").alias("a"),
                    F.greatest("node", "best.other").alias("b")).distinct())


def with_sketches(sets: DataFrame) -> DataFrame:
    """Add each set's size and a sketch of SKETCH_BITS bits: those its shingles point to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = [_numbers(s.as_py()) for s in batch.column(1)]
            sketches = []
            for shingles in numbers:
                bits = np.zeros(SKETCH_BITS, np.uint8)
                bits[shingles % np.uint64(SKETCH_BITS)] = 1
                sketches.append(np.packbits(bits).tobytes())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(map(len, numbers), pa.int64()), pa.array(sketches)],
                names=["node", "shingles", "size", "sketch"])

    return sets.select("node", "shingles").mapInArrow(
        run, "node long, shingles binary, size long, sketch binary")


def part_pairs(labelled: DataFrame, part_members: int) -> DataFrame:
    """Deal each signature's members into parts, and give each a row for every pair of parts to compare.

    Adds ``part``, and ``low`` and ``high``, the pair.  Members of the largest component have parts of
    their own, which are compared with those of the others only: they are linked already.
    """
    sizes = (labelled.groupBy("signature", "component").agg(F.count("*").alias("n"))
             .groupBy("signature").agg(F.sum("n").alias("members"),
                                       F.max(F.struct("n", "component")).alias("main")))
    few = F.col("members") <= part_members
    # Parts 0 to mains - 1 are the largest component's, the others follow.
    mains = F.when(few, 0).otherwise(F.ceil(F.col("main.n") / part_members)).cast("int")
    others = F.when(few, 1).otherwise(
        F.ceil((F.col("members") - F.col("main.n")) / part_members)).cast("int")
    is_main = (F.col("mains") > 0) & (F.col("component") == F.col("main.component"))
    dealt = F.xxhash64("node", F.lit("part"))
    part = F.when(is_main, F.pmod(dealt, F.greatest("mains", F.lit(1)))).otherwise(
        F.col("mains") + F.pmod(dealt, F.col("others")))
    first = F.when(is_main, F.col("mains")).otherwise(0)
    return (labelled.join(sizes.withColumn("mains", mains).withColumn("others", others), "signature")
            .withColumn("part", part.cast("int"))
            .withColumn("with", F.explode(F.sequence(first, F.col("mains") + F.col("others") - 1)))
            .select(*labelled.columns, "part", F.least("part", "with").alias("low"),
                    F.greatest("part", "with").alias("high")))


def distinct_groups(labelled: DataFrame) -> DataFrame:
    """Members of one signature for each list of members; near copies share many signatures."""
    members = [F.bit_xor(F.xxhash64("node", F.lit(k))).alias(f"members_{k}") for k in (1, 2)]
    lists = labelled.groupBy("signature").agg(F.count("*").alias("n"), *members)
    first = lists.groupBy("n", "members_1", "members_2").agg(F.min("signature").alias("signature"))
    return labelled.join(first.select("signature"), "signature", "left_semi")


def remaining_links(labelled: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) that join all components with similar members under a common signature.

    Similar sets of m and n elements differ in at most (m + n) / 7, and their sketches in no more
    bits.  Members are dealt into parts, and each pair of parts is compared in blocks inside a task:
    sketches first, then the sets of those that pass, unless links of the same task join their
    components already.  A task thus gives fewer links than it has components, and holds two parts at
    most, however many members a signature has.
    """
    pair = ["signature", "low", "high"]
    sketched = (part_pairs(labelled, PART_MEMBERS).join(sets, "node")
                .repartition(*pair).sortWithinPartitions(*pair)
                .select(*pair, "part", "node", "component", "size", "sketch", "shingles"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict[int, int] = {}
        different: set[tuple[int, int]] = set()

        def top(component: int) -> int:
            while component in above:
                if above[component] in above:
                    above[component] = above[above[component]]
                component = above[component]
            return component

        def linked(rows: list[tuple]) -> Iterator[tuple[int, int]]:
            parts, nodes, groups, sizes, sketches, shingles = zip(*rows)
            parts, sizes = np.array(parts), np.array(sizes)
            one_part = (parts == parts[0]).all()
            sketches = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(rows), -1)
            for i in range(0, len(rows), BLOCK):
                for j in range(i, len(rows), BLOCK):
                    tops = np.array([top(g) for g in groups[i:i + BLOCK]])
                    others = np.array([top(g) for g in groups[j:j + BLOCK]])
                    a, b = slice(i, i + BLOCK), slice(j, j + BLOCK)
                    near = tops[:, None] != others[None]
                    if not one_part:  # pairs inside a part have a turn of their own
                        near &= parts[a, None] != parts[None, b]
                    if not near.any():
                        continue
                    apart = np.zeros(near.shape, np.int64)
                    for word in range(sketches.shape[1]):
                        apart += np.bitwise_count(sketches[a, None, word] ^ sketches[None, b, word])
                    most = (sizes[a, None] + sizes[None, b]) * (SIMILAR[1] - SIMILAR[0]) / sum(SIMILAR)
                    for x, y in zip(*(k.tolist() for k in np.nonzero(near & (apart <= most)))):
                        x, y = x + i, y + j
                        one, other = top(groups[x]), top(groups[y])
                        pair = (min(nodes[x], nodes[y]), max(nodes[x], nodes[y]))
                        if one == other or pair in different:
                            continue
                        if similar(_numbers(shingles[x]), _numbers(shingles[y])):
                            above[one] = other
                            yield pair
                        else:
                            if len(different) > 1_000_000:
                                different.clear()
                            different.add(pair)

        def found(rows: list[tuple]) -> pa.RecordBatch:
            pairs = list(linked(rows)) if len(rows) > 1 else []
            return pa.RecordBatch.from_arrays(
                [pa.array([p[side] for p in pairs], pa.int64()) for side in (0, 1)],
                names=["a", "b"])

        current, rows = None, []
        for batch in batches:
            for signature, low, high, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if (signature, low, high) != current:
                    if len(rows) > 1:
                        yield found(rows)
                    current, rows = (signature, low, high), []
                rows.append(row)
        yield found(rows)

    return sketched.mapInArrow(run, "a long, b long")


def link_similar(docs: DataFrame, id_column: str = "doc_id",
                 keep: Sequence[str] = ()) -> DataFrame:
    """Each row's n_shingles and component_id, the smallest id its text reaches over links.

    Texts link from a Jaccard similarity of 0.75 on.  Equal sets are one node from the start, so
    copies cost nothing; pairs come from shared signatures, and every pair is confirmed by its
    sets.  Null and empty texts link with nothing, equal ids count as one smallest id, and a
    null id is passed over unless a group has no other.  ``component`` is null without words and
    names the group otherwise, also where groups share an id.  The columns ``keep`` are added.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "similar-sets")

    def stored(name: str, frame: DataFrame) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    write_sets(docs, f"{folder}/sets", id_column, keep)
    every = spark.read.parquet(f"{folder}/sets")
    members = stored("members", shared_signatures(every))
    # The sets of nodes that share a signature, each once.
    rows = (every.select("node", "row").join(members.select("node").distinct(), "node", "left_semi")
            .groupBy("node").agg(F.min("row").alias("row")))
    sets = stored("candidates", with_sketches(
        every.select("row", "shingles").join(rows, "row")))
    found = spark.createDataFrame([], "node long, component long")
    for turn in range(1, PIVOT_ROUNDS + 2):
        labelled = stored(f"labelled-{turn}", _labelled(members, found))
        if labelled.isEmpty():
            break
        links = stored(f"links-{turn}", confirmed(pivot_pairs(labelled, turn), sets)
                       if turn <= PIVOT_ROUNDS else remaining_links(
                           stored("groups-left", distinct_groups(labelled)), sets))
        # What is known ties each node to its component already; only new links are added.
        if not links.isEmpty():
            found = components(found.toDF("a", "b").union(links))
    groups = stored("groups", every.where("node is not null").groupBy("node")
                    .agg(F.min("doc_id").alias("first")).join(found, "node", "left")
                    .withColumn("component", F.coalesce("component", "node")))
    named = stored("named", groups.join(
        groups.groupBy("component").agg(F.min("first").alias("component_id")), "component")
        .select("node", "component", "component_id"))
    return every.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "component", *keep)


def keep_first_of_similar(docs: DataFrame) -> DataFrame:
    """The documents, with one row left of each group of similar ones.

    It is the one with the smallest doc_id; a null id comes last.  Documents without words are similar to
    nothing, and all stay.
    """
    spark = docs.sparkSession
    path = f"{run_folder(spark, 'one-copy')}/chosen"
    text_hash = F.xxhash64("text")
    row = ["doc_id", "text_hash"]
    groups = link_similar(docs.select("doc_id", "text", text_hash.alias("text_hash")), keep=["text_hash"])
    (groups.where("component is not null").groupBy("component", *row).agg(F.count("*").alias("copies"))
     .groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), *row, "copies")).alias("first"))
     .select("first.*").write.parquet(path))
    chosen = spark.read.parquet(path).alias("chosen")
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    rows = (docs.select(F.struct(*(quoted(c) for c in docs.columns)).alias("document"), has_words.alias("has_words"),
                        "doc_id", text_hash.alias("text_hash")).alias("docs")
            .join(chosen, F.col("docs.doc_id").eqNullSafe(F.col("chosen.doc_id"))
                  & (F.col("docs.text_hash") == F.col("chosen.text_hash")), "left")
            .select("document", "has_words", "docs.doc_id", "docs.text_hash", "copies"))
    kept = rows.where("not has_words or copies = 1").select("document.*")
    if not chosen.where("copies > 1").isEmpty():
        # Rows with the same id and text: any of them stays.
        number = F.row_number().over(Window.partitionBy(*row).orderBy("text_hash"))
        kept = kept.union(rows.where("has_words and copies > 1").withColumn("number", number)
                          .where("number = 1").select("document.*"))
    return kept


def run_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document is in."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return link_similar(documents).drop("component")
