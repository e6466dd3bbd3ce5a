"""Turn trees of replies into training conversations: find the best branches, format each as one text."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import run_folder

TURN, TURN_END = "<|im_start|>", "<|im_end|>\n"
# The role whose texts a model is trained to write.
TRAINED_ROLE = "assistant"
# A conversation goes on in another row after so many characters; turns are never cut.
PIECE_CHARS = 1_000_000

# Strings with a meaning in this template or other common ones.  In a text, each gets a backslash after
# its first character, or one more if it has some, so that none is left and all can be restored.
_CONTROL = r"(?:\|[a-z_]+\|>|/?s>|/?INST\]|</?SYS>>)"
_ESCAPE = re.compile(rf"([<\[]\\*)(?={_CONTROL})")
_RESTORE = re.compile(rf"([<\[]\\*)\\(?={_CONTROL})")


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\", text)


def restore(text: str) -> str:
    return _RESTORE.sub(r"\1", text)


def escape_role(role: str) -> str:
    """A role stands on a line of its own, so line breaks in it are written as backslash and n."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def restore_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], restore(role))


def messages_in_order(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Messages and links, as ``format_branches`` takes them, of conversations (conv_id, turn, role,
    text) without branches: each turn replies to the one before.

    A null turn comes first.  Turns with the same number are one message in several rows.
    """
    messages = turns.select(F.col("conv_id").alias("tree"),
                            F.coalesce(F.col("turn").cast("long"), F.lit(-2 ** 63)).alias("message"),
                            "role", "text")
    order = Window.partitionBy("tree").orderBy("message")
    links = messages.select("tree", "message").distinct().withColumn("parent", F.lag("message").over(order))
    return messages, links.withColumn("score", F.lit(0.0))


def _on(left: str, right: str, column: str):
    return (F.col(f"{left}.tree").eqNullSafe(F.col(f"{right}.tree"))
            & (F.col(f"{left}.{column}") == F.col(f"{right}.message")))


def best_branches(links: DataFrame, best: int = 1) -> DataFrame:
    """(tree, branch, message, above): the messages of each tree's ``best`` branches.

    ``links`` has tree, message, parent and score.  A branch runs from a root to a message without
    replies, whose id names it; ``above`` counts the steps up from there.  Branches with a higher mean
    score come first (null counts as 0), then longer ones, then those with smaller ids.

    A message is a root if its parent is null, missing or itself.  Of repeated links, the smallest parent
    and the highest score count.  Messages without an id, and those that reply to each other in a
    circle with all below them, are left out.

    Every turn of the search joins the table with itself and doubles the steps that each row knows, so
    a branch of a thousand messages takes ten.  Texts take no part in it.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "reply-trees")

    def stored(name: str, frame: DataFrame) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    single = stored("links", links.where("message is not null").groupBy("tree", "message").agg(
        F.min("parent").alias("parent"), F.coalesce(F.max("score").cast("double"), F.lit(0.0)).alias("total")))
    known = single.alias("a").join(single.select("tree", "message").alias("b"), _on("a", "b", "parent"), "left")
    # up: the message that many steps above, null above the root.
    state = stored("steps-0", known.select("a.tree", "a.message", F.lit(1).cast("long").alias("steps"), "total",
                                           F.when(F.col("b.message") != F.col("a.message"), F.col("b.message"))
                                           .alias("up")))
    leaves = state.select("tree", "message").alias("a").join(
        state.select("tree", F.col("up").alias("message")).alias("b"), _on("a", "b", "message"), "left_anti")
    messages, jumps = single.count(), []
    for turn in itertools.count(1):
        climbing = state.where("up is not null")
        if 2 ** len(jumps) > messages or climbing.isEmpty():
            break
        jumps.append(climbing.select("tree", "message", "up"))
        higher = climbing.alias("a").join(state.alias("b"), _on("a", "b", "up")).select(
            "a.tree", "a.message", (F.col("a.steps") + F.col("b.steps")).alias("steps"),
            (F.col("a.total") + F.col("b.total")).alias("total"), "b.up")
        state = stored(f"steps-{turn}", state.where("up is null").unionByName(higher))
    order = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("steps")), F.desc("steps"),
                                               "message")
    chosen = (state.where("up is null").alias("a").join(leaves.alias("b"), _on("a", "b", "message"), "left_semi")
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= best))
    places = stored("places-0", chosen.select("tree", F.col("message").alias("branch"), "message",
                                              F.lit(0).cast("long").alias("above")))
    for turn, jump in enumerate(jumps):
        places = places.union(stored(f"places-{turn + 1}", places.alias("a").join(
            jump.alias("b"), _on("a", "b", "message")).select(
                "a.tree", "a.branch", "b.up", F.col("a.above") + 2 ** turn)))
    return places


def format_branches(messages: DataFrame, links: DataFrame, best: int = 1) -> DataFrame:
    """(tree, branch, piece, text, trained): the best branches of each tree, each as one conversation.

    ``messages`` has tree, message, role and text; see ``best_branches`` for ``links``.  Null roles and
    texts are empty.  Several rows of one message follow each other, ordered by role and text.
    ``trained`` has the start and end, in characters, of what a model learns to write.  Pieces are
    numbered from 0 and come in order within their partition.

    Texts are shuffled once, together with their places; a task then holds one piece at a time.
    """
    places = best_branches(links, best)
    branch = dict(places.dtypes)["branch"]
    texts = messages.select("tree", "message", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"), F.lit(None).cast(
                                f"struct<branch: {branch}, above: bigint>").alias("place"))
    rows = texts.union(places.select("tree", "message", F.lit(None), F.lit(None), F.struct("branch", "above")))
    of_message = F.collect_list("place").over(Window.partitionBy("tree", "message"))
    dealt = (rows.repartition("tree").withColumn("places", of_message).where("place is null")
             .select("tree", F.explode("places").alias("place"), "role", "text")
             .select("tree", "place.*", "role", "text")
             .sortWithinPartitions("tree", "branch", F.desc("above"), "role", "text"))
    schema = (f"tree {dict(dealt.dtypes)['tree']}, branch {branch}, piece int, text string, "
              "trained array<struct<start: int, end: int>>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, piece, parts, chars, trained = None, 0, [], 0, []
        names = ["tree", "branch", "piece", "text", "trained"]
        types: list[pa.DataType] = []

        def done() -> pa.RecordBatch:
            values = [*current, piece, "".join(parts), trained]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names=names)

        for batch in batches:
            types = [batch.schema.field("tree").type, batch.schema.field("branch").type, pa.int32(), pa.string(),
                     pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))]
            columns = (batch.column(c).to_pylist() for c in ("tree", "branch", "role", "text"))
            for tree, branch_id, role, text in zip(*columns):
                if parts and ((tree, branch_id) != current or chars >= PIECE_CHARS):
                    yield done()
                    piece = piece + 1 if (tree, branch_id) == current else 0
                    parts, chars, trained = [], 0, []
                current = tree, branch_id
                head, body = f"{TURN}{escape_role(role)}\n", escape(text)
                if role == TRAINED_ROLE:
                    trained.append({"start": chars + len(head), "end": chars + len(head) + len(body)})
                parts += [head, body, TURN_END]
                chars += len(head) + len(body) + len(TURN_END)
        if parts:
            yield done()

    return dealt.mapInArrow(run, schema)


def parse_turns(text: str) -> Iterator[tuple[str, str]]:
    """The roles and texts of a formatted piece, restored."""
    for turn in text.split(TURN_END)[:-1]:
        role, _, body = turn.removeprefix(TURN).partition("\n")
        yield restore_role(role), restore(body)


def describe_conversations(formatted: DataFrame) -> DataFrame:
    """(tree, branch, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars), read back from
    what ``format_branches`` gives.

    ``turns_sha256`` covers role, line break, text and line break of every turn; ``loss_sha256`` and
    ``loss_chars`` all text that a model learns to write.
    """
    types = dict(formatted.dtypes)
    names = ["tree", "branch", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, turns, loss, sizes = None, None, None, []
        for batch in batches:
            rows = []
            for tree, branch, piece, text, trained in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or not piece:
                    if current:
                        rows.append([*current, sizes[0], turns.hexdigest(), sizes[1], loss.hexdigest(), sizes[2]])
                    current, turns, loss, sizes = (tree, branch), hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                for role, body in parse_turns(text):
                    turns.update(f"{role}\n{body}\n".encode())
                    sizes[0] += 1
                for span in trained:
                    learned = restore(text[span["start"]:span["end"]])
                    loss.update(learned.encode())
                    sizes[1] += len(learned)
                sizes[2] += len(text)
            yield batch_of(rows, batch.schema)
            schema = batch.schema
        if current:
            yield batch_of([[*current, sizes[0], turns.hexdigest(), sizes[1], loss.hexdigest(), sizes[2]]], schema)

    def batch_of(rows: list[list], schema: pa.Schema) -> pa.RecordBatch:
        kinds = [schema.field("tree").type, schema.field("branch").type, pa.int64(), pa.string(), pa.int64(),
                 pa.string(), pa.int64()]
        columns = list(zip(*rows)) or [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)

    return formatted.mapInArrow(
        run, f"tree {types['tree']}, branch {types['branch']}, n_turns long, turns_sha256 string, "
             "loss_chars long, loss_sha256 string, formatted_chars long")
