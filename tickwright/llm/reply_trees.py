"""Conversations from trees of replies: the paths from first message to last reply, ranked and formatted.

Paths are found by self-joins that double their reach: after k joins a message knows its ancestor 2**k replies
up.  A thread of a thousand replies takes ten joins, and no join's output grows faster than the messages.
All work is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.llm.shared import saved

TURN_START, TURN_END = "### ", "</turn>\n"


def escaped(text: Column) -> Column:
    """Text without any turn marker: a backslash goes before each backslash and #, and each / that follows <."""
    return F.regexp_replace(text, r"[\\#]|(?<=<)/", r"\\$0")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _jumps(messages: DataFrame) -> list[DataFrame]:
    """For each k, (tree, id, up, gained): the ancestor 2**k replies up, and the scores from the parent up to it."""
    parents = messages.select("tree", F.col("id").alias("parent"), F.col("score").alias("gained"))
    replies = messages.where("parent < id").select("tree", "id", "parent").join(parents, ["tree", "parent"])
    jumps = [saved(replies.select("tree", "id", F.col("parent").alias("up"), "gained"), "reply_jumps")]
    while not jumps[-1].isEmpty():
        onward = jumps[-1].select("tree", F.col("id").alias("up"), F.col("up").alias("next"), F.col("gained").alias("more"))
        jumps.append(saved(jumps[-1].join(onward, ["tree", "up"]).select(
            "tree", "id", F.col("next").alias("up"), (F.col("gained") + F.col("more")).alias("gained")), "reply_jumps"))
    return jumps[:-1]


def best_paths(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """(tree, leaf, id, height) for each message on the chosen paths; height counts the replies down to the leaf.

    ``messages`` has (tree, id, parent, score) with ids unique in a tree and rising with time.  A parent that is
    null, missing or not earlier makes a message a first one.  Each tree's paths are ranked by mean score, then by
    the later leaf.
    """
    jumps = _jumps(messages)
    answered = messages.where("parent < id").select("tree", F.col("parent").alias("id"))
    paths = messages.join(answered, ["tree", "id"], "left_anti").select(
        "tree", F.col("id").alias("leaf"), "id", "score", F.lit(0).cast("long").alias("height"))
    for k in reversed(range(len(jumps))):
        paths = paths.join(jumps[k], ["tree", "id"], "left").select(
            "tree", "leaf", F.coalesce("up", "id").alias("id"), (F.col("score") + F.coalesce("gained", F.lit(0.0))).alias("score"),
            (F.col("height") + F.when(F.col("up").isNotNull(), 1 << k).otherwise(0)).alias("height"))
    order = Window.partitionBy("tree").orderBy(F.desc(F.col("score") / (F.col("height") + 1)), F.desc("leaf"))
    chosen = paths.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_tree)
    on_path = saved(chosen.select("tree", "leaf", F.col("leaf").alias("id"), F.lit(0).cast("long").alias("height")), "chosen_leaves")
    for k in reversed(range(len(jumps))):
        # A message at any height is reached by one choice of jumps, so each appears once.
        reached = F.array(F.struct("id", "height"), F.when(F.col("up").isNotNull(), F.struct(F.col("up").alias("id"), (F.col("height") + (1 << k)).alias("height"))))
        on_path = on_path.join(jumps[k].select("tree", "id", "up"), ["tree", "id"], "left").select(
            "tree", "leaf", F.explode(reached).alias("at")).where("at is not null").select("tree", "leaf", "at.id", "at.height")
    return on_path


def formatted(messages: DataFrame, per_tree: int = 1, learn_from: str = "assistant") -> DataFrame:
    """One conversation per chosen path: (tree, leaf, text, loss_spans).

    ``messages`` has (tree, id, parent, role, text, score).  A turn is ``### role: text</turn>`` and a line break;
    roles are written as in a URL.  ``loss_spans`` holds (start, length) in code points of each text whose role is
    ``learn_from``, in order.  Null roles and texts count as empty, a null score as 0.
    """
    messages = messages.withColumn("score", F.coalesce("score", F.lit(0.0)).cast("double"))
    paths = best_paths(messages.select("tree", "id", "parent", "score"), per_tree)
    role, text = F.coalesce("role", F.lit("")), escaped(F.coalesce("text", F.lit("")))
    turns = paths.join(messages, ["tree", "id"]).select(
        "tree", "leaf", "height", (role == learn_from).alias("learn"), F.concat(F.lit(TURN_START), F.url_encode(role), F.lit(": ")).alias("head"), text.alias("body"))
    length = F.char_length("head") + F.char_length("body") + len(TURN_END)
    until = F.sum(length).over(Window.partitionBy("tree", "leaf").orderBy(F.desc("height")))
    placed = turns.select("tree", "leaf", F.struct(
        until.alias("until"), F.concat("head", "body", F.lit(TURN_END)).alias("turn"), "learn",
        (until - F.char_length("body") - len(TURN_END)).alias("start"), F.char_length("body").cast("long").alias("length")).alias("t"))
    gathered = placed.groupBy("tree", "leaf").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")))
    return gathered.select("tree", "leaf", F.array_join(F.col("turns.turn"), "").alias("text"), spans.alias("loss_spans"))


def turns_of(text: Column) -> Column:
    """Read a formatted conversation back: an array of (role, text)."""
    parts = F.filter(F.split(text, TURN_END), lambda part: part != "")
    colon = lambda part: F.instr(part, ":")
    return F.transform(parts, lambda part: F.struct(
        F.url_decode(F.substr(part, F.lit(len(TURN_START) + 1), colon(part) - len(TURN_START) - 1)).alias("role"),
        unescaped(F.substr(part, colon(part) + 2)).alias("text")))


def learned_text(text: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, nothing between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(F.substr(text, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def turn_messages(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text): each row replies to the one before it.

    Rows without a turn come first; rows with one turn are ordered by role and text, and repeated rows all stay.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select(F.struct("conv_id").alias("tree"), F.row_number().over(order).cast("long").alias("id"), "role", "text")
    return numbered.select("tree", "id", (F.col("id") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain conversations and read them back: sizes and SHA-256 digests of all turns and of the learned text."""
    made = saved(formatted(turn_messages(turns)), "formatted_conversations")
    read = made.select(F.col("tree.conv_id").alias("conv_id"), turns_of(F.col("text")).alias("turns"),
                       learned_text(F.col("text"), F.col("loss_spans")).alias("learned"), F.char_length("text").cast("long").alias("formatted_chars"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                       F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
