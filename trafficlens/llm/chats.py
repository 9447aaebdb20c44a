"""Conversations from reply trees, one for each way from a first message to a last reply.

A turn is written as ``<turn role>text</turn>`` and a line break. Inside roles and texts the
backslash and the angle brackets are escaped, so nothing that a user writes can pass for a mark.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trafficlens.llm.words import text_udf
from trafficlens.session import ensure_checkpoint_dir

_OPEN, _CLOSE, _END = "<turn ", ">", "</turn>\n"
_ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    """The text without angle brackets; ``unescape`` gives it back."""
    for char, code in _ESCAPES:
        text = text.replace(char, code)
    return text


def unescape(text: str) -> str:
    for char, code in reversed(_ESCAPES):
        text = text.replace(code, char)
    return text


def write_turns(turns: list[dict]) -> tuple[str, list[dict]]:
    """The conversation as text, and where in it the texts lie that a model learns to write."""
    out, at, spans = [], 0, []
    for turn in turns:
        role, text = turn["role"] or "", escape(turn["text"] or "")
        head = _OPEN + escape(role) + _CLOSE
        if role == LEARNED_ROLE:
            spans.append({"start": at + len(head), "end": at + len(head) + len(text)})
        out += [head, text, _END]
        at += len(head) + len(text) + len(_END)
    return "".join(out), spans


def read_turns(text: str) -> list[tuple[str, str]]:
    """The role and text of each turn of a written conversation."""
    turns = (part.removeprefix(_OPEN).partition(_CLOSE) for part in text.split(_END)[:-1])
    return [(unescape(role), unescape(said)) for role, _, said in turns]


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every way from a root to a leaf: ``tree``, ``leaf``, and for each message on it ``node`` and ``depth``.

    ``messages`` has ``tree``, ``node`` and ``parent``. ``depth`` counts from the leaf, which has 0. A message whose
    parent is null or missing is a root; messages in a circle belong to no way. Joins the messages to those 1, 2, 4, ...
    above them, so long conversations take few joins.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    nodes = messages.select("tree", "node", "parent").where("node is not null").dropDuplicates(["tree", "node"]).checkpoint()
    known = nodes.select("tree", F.col("node").alias("parent"))
    jumps = [nodes.where("parent is not null").join(known, ["tree", "parent"]).select("tree", "node", F.col("parent").alias("up"))
             .checkpoint()]
    left, before = jumps[0].count(), -1
    while left and left != before:
        above = jumps[-1].select("tree", F.col("node").alias("up"), F.col("up").alias("top"))
        jumps.append(jumps[-1].join(above, ["tree", "up"]).select("tree", "node", F.col("top").alias("up")).checkpoint())
        left, before = jumps[-1].count(), left
    parents = jumps[0].select("tree", F.col("up").alias("node"))
    paths = (nodes.join(parents, ["tree", "node"], "left_anti")
             .select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("depth")))
    for power in reversed(range(len(jumps))):
        higher = paths.join(jumps[power], ["tree", "node"]).select(
            "tree", "leaf", F.col("up").alias("node"), (F.col("depth") + (1 << power)).alias("depth"))
        # Stored, or the next step would work out all steps before it twice.
        paths = paths.union(higher).checkpoint()
    return paths


def format_conversations(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """Each chosen way through each reply tree as one text to learn from.

    ``messages`` has ``tree``, ``node``, ``parent``, ``score``, ``role`` and ``text``; null scores count as 0, null roles
    and texts are empty. Returns ``tree``, ``branch`` (1 for the highest mean score; ties go to the smaller leaf), ``text``
    and ``learned``, the spans of the assistant's texts. ``branches`` keeps that many of each tree; all by default.
    """
    paths = reply_paths(messages)
    turn = F.struct((-F.col("depth")).alias("place"), "role", "text")
    rows = paths.join(messages.dropDuplicates(["tree", "node"]).drop("parent"), ["tree", "node"])
    ways = rows.groupBy("tree", "leaf").agg(F.avg(F.coalesce("score", F.lit(0))).alias("score"),
                                            F.array_sort(F.collect_list(turn)).alias("turns"))
    best = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    ways = ways.withColumn("branch", F.row_number().over(best))
    if branches is not None:
        ways = ways.where(F.col("branch") <= branches)
    return ways.select("tree", "branch", _written(F.col("turns")).alias("written")).select("tree", "branch", "written.*")


def _written(turns: Column) -> Column:
    @text_udf("text string, learned array<struct<start: int, end: int>>")
    def compute(conversations: pa.Array) -> pa.Array:
        written = [write_turns(t) for t in conversations.to_pylist()]
        spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array([t for t, _ in written], pa.string()),
                                           pa.array([s for _, s in written], spans)], ["text", "learned"])

    return compute(turns)


def linear_messages(turns: DataFrame) -> DataFrame:
    """Conversations without branches as messages that each reply to the one before, for ``format_conversations``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Rows of equal turn follow each other by role and text,
    null turns come first.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return turns.select(F.col("conv_id").alias("tree"), place.alias("node"), "role", "text").select(
        "tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), F.lit(0.0).alias("score"), "role", "text")
