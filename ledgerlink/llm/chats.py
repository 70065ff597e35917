"""Reply trees formatted as training conversations.

A message replies to at most one other, so a tree of replies has one path from
its root to each leaf. ``best_paths`` finds the paths by joining the messages
with themselves: each round doubles the distance between a message and the
ancestor it knows, so a thread of a million replies takes twenty joins. Branches
are ranked by the scores of their messages, and ``format_paths`` writes each
chosen path as one conversation with marked turns and a loss mask.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from functools import reduce
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.llm.storage import store

START, END = "<|im_start|>", "<|im_end|>\n"
#: Strings that models read as control tokens. Inside texts a backslash after their first character breaks them up.
CONTROL = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_TAILS = "|".join(re.escape(x[1:]) for x in CONTROL)
_TO_ESCAPE = rf"([<\[])(?=\\*(?:{_TAILS}))"
_ESCAPED = re.compile(rf"([<\[])\\(?=\\*(?:{_TAILS}))")
#: Turns that one row of a formatted conversation holds at most.
TURNS = 32


def escape(text: Column) -> Column:
    """The text with its control strings broken up; ``unescape`` restores it."""
    return F.regexp_replace(text, _TO_ESCAPE, r"$1\\")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best root-to-leaf paths of each tree: tree_id, branch (from 1), turns, message_id, turn (from 0).

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id`` and ``score``. A
    branch's score is the sum over its messages, NULL counting as 0; equal ones
    go by the smaller id of the leaf. A message whose parent is NULL, missing or in another
    tree is a root. Rows that repeat an id count once, with the smallest parent.
    Messages that reply to each other in a circle have no root and no path.
    """
    parent = F.min(F.struct(F.col("parent_id").isNull(), "parent_id", "tree_id", F.coalesce("score", F.lit(0.0)).cast("double").alias("score")))
    nodes = messages.filter("message_id is not null").groupBy("message_id").agg(parent.alias("first"))
    nodes = store(nodes.select("message_id", F.col("first.parent_id").alias("up"), "first.tree_id", "first.score", F.lit(1).cast("long").alias("turns")), "messages")
    sizes = nodes.groupBy("tree_id").agg(F.count("*").alias("size"))
    sized = nodes.alias("n").join(sizes.alias("s"), F.col("n.tree_id").eqNullSafe(F.col("s.tree_id"))).select("n.*", "size")
    own = sized.select(F.col("message_id").alias("up"), F.col("tree_id").alias("its_tree"), F.lit(True).alias("known"))
    linked = sized.filter("up is not null").join(own, "up", "left").withColumn("up", F.expr("if(known and its_tree <=> tree_id, up, null)"))
    jumps = [store(linked.select(sized.columns).unionByName(sized.filter("up is null")), "replies")]

    # Each round, a message takes over what the ancestor that it knows has summed up, and that one's
    # ancestor. Trees with no more messages than a jump is long are done.
    while not (here := jumps[-1].filter(F.col("size") > 2 ** (len(jumps) - 1))).isEmpty():
        above = here.select(F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"), F.col("turns").alias("longer"))
        further = here.filter("up is not null").join(above, "up").select(
            "message_id", F.col("next").alias("up"), "tree_id", (F.col("score") + F.col("more")).alias("score"), (F.col("turns") + F.col("longer")).alias("turns"), "size",
        )
        jumps.append(store(further.unionByName(here.filter("up is null")), "replies"))

    done = reduce(DataFrame.unionByName, [rows.filter(F.col("size") <= 2**k) for k, rows in enumerate(jumps)])
    parents = jumps[0].filter("up is not null").select(F.col("up").alias("message_id")).distinct()
    order = Window.partitionBy("tree_id").orderBy(F.desc("score"), "message_id")
    leaves = done.filter("up is null").join(parents, "message_id", "left_anti").withColumn("branch", F.row_number().over(order))
    found = [store(leaves.filter(F.col("branch") <= branches).select("tree_id", "branch", "turns", "message_id", (F.col("turns") - 1).alias("turn")), "paths")]
    # From the leaf up, each known place adds the one that lies 2**k messages above it.
    for k in range(len(jumps) - 1, -1, -1):
        far = reduce(DataFrame.unionByName, found).filter(F.col("turn") >= 2**k).join(jumps[k].select("message_id", "up"), "message_id")
        found.append(store(far.select("tree_id", "branch", "turns", F.col("up").alias("message_id"), (F.col("turn") - 2**k).alias("turn")), "paths"))
    return reduce(DataFrame.unionByName, found)


def format_paths(messages: DataFrame, paths: DataFrame, trained: Sequence[str] = ("assistant",)) -> DataFrame:
    """Each path as a conversation: tree_id, branch, part, parts, text, loss.

    ``messages`` has ``message_id``, ``role`` and ``text``; NULL counts as empty.
    Conversations of more than ``TURNS`` turns continue in further parts, so that no
    row grows without bound. ``loss`` lists the code points of ``text`` that a
    model is trained on: the texts of the trained roles.
    """
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit("")) for x in ("role", "text"))
    turns = messages.select("message_id", role.alias("role"), escape(text).alias("body")).join(paths, "message_id").select(
        "tree_id", "branch", F.floor(F.col("turn") / TURNS).alias("part"), F.ceil(F.col("turns") / TURNS).alias("parts"),
        F.struct("turn", F.concat(F.lit(START), F.url_encode("role"), F.lit("\n")).alias("head"), "body", F.col("role").isin(*trained).alias("trained")).alias("piece"),
    )
    parts = turns.groupBy("tree_id", "branch", "part", "parts").agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("loss"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["head"])
        end = start + F.length(piece["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(END)).alias("at"), F.when(piece["trained"], F.concat(state["loss"], span)).otherwise(state["loss"]).alias("loss"))

    whole = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    return parts.select("tree_id", "branch", "part", "parts", whole.alias("text"), F.aggregate("pieces", nothing, add, lambda s: s["loss"]).alias("loss"))


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a formatted part."""
    for turn in text.split(END)[:-1]:
        role, _, body = turn.removeprefix(START).partition("\n")
        yield unquote_plus(role), unescape(body)


def digests(formatted: DataFrame) -> DataFrame:
    """What a formatted table says, per conversation: its turns, its text under the loss mask, and its length.

    Conversations of one part are read where they lie. The parts of longer ones
    are brought together in order and read one at a time.
    """
    key = f"tree_id {dict(formatted.dtypes)['tree_id']}, branch int"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, rows = None, None, []

        def row() -> tuple:
            n_turns, turns, loss_chars, loss, chars = current
            return *ids, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        for batch in batches:
            for at in range(batch.num_rows):
                tree_id, branch, part, text, spans = (c[at].as_py() for c in batch.columns)
                if part == 0:
                    if current:
                        rows.append(row())
                    current, ids = [0, hashlib.sha256(), 0, hashlib.sha256(), 0], (tree_id, branch)
                for role, body in read_turns(text):
                    current[0] += 1
                    current[1].update(f"{role}\n{body}\n".encode())
                for span in spans:
                    trained = unescape(text[span["start"] : span["end"]])
                    current[2] += len(trained)
                    current[3].update(trained.encode())
                current[4] += len(text)
            if rows:
                yield table(rows)
                rows = []
        if current:
            yield table([row()])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(fields, r, strict=True)) for r in rows], schema=schema)

    fields = ["tree_id", "branch", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = pa.schema([("tree_id", _arrow_type(formatted, "tree_id")), ("branch", pa.int32()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    out = f"{key}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    columns = ["tree_id", "branch", "part", "text", "loss"]
    short = formatted.filter("parts = 1").select(columns)
    long = formatted.filter("parts > 1").select(columns).repartition("tree_id", "branch").sortWithinPartitions("tree_id", "branch", "part")
    return short.mapInArrow(read, out).unionByName(long.mapInArrow(read, out))


def _arrow_type(df: DataFrame, column: str) -> pa.DataType:
    return df.select(column).limit(0).toArrow().schema.field(0).type


def as_replies(turns: DataFrame) -> DataFrame:
    """Plain conversations as reply trees with one branch: each row replies to the one before it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. No row is lost:
    those of equal turns follow each other by role and text, and NULL turns
    come last. Rows are numbered over a sort that splits long conversations
    over many tasks; only ids move in it.
    """
    rows = store(turns.select(F.col("conv_id").alias("tree_id"), "turn", "role", "text").withColumn("message_id", F.monotonically_increasing_id()), "turns")
    order = ["tree_id", F.col("turn").asc_nulls_last(), "role", "hash", "message_id"]
    narrow = rows.select("tree_id", "turn", "role", F.xxhash64("text").alias("hash"), "message_id")
    placed = store(narrow.repartitionByRange(*order).sortWithinPartitions(*order).select("tree_id", "message_id", F.monotonically_increasing_id().alias("at")), "order")
    task = F.shiftright("at", 33)
    sizes = placed.groupBy(task.alias("task")).count()
    before = sizes.select("task", (F.sum("count").over(Window.orderBy("task")) - F.col("count")).alias("before"))
    numbered = placed.withColumn("task", task).join(before, "task").select("tree_id", "message_id", (F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)).alias("number"))
    last = numbered.select("tree_id", F.col("message_id").alias("parent_id"), (F.col("number") + 1).alias("number"))
    links = numbered.alias("a").join(last.alias("b"), (F.col("a.number") == F.col("b.number")) & F.col("a.tree_id").eqNullSafe(F.col("b.tree_id")), "left").select("a.message_id", "b.parent_id")
    return rows.join(links, "message_id").select("tree_id", "message_id", "parent_id", F.lit(0.0).alias("score"), "role", "text")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format plain conversations, store them, and report what the stored rows say of each."""
    messages = as_replies(turns)
    formatted = store(format_paths(messages, best_paths(messages)), "conversations")
    return digests(formatted).withColumnRenamed("tree_id", "conv_id")
