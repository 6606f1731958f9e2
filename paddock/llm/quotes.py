"""Mail threads as conversations: quotations are linked to the messages that they quote, then removed.

A message's lines have quote levels by the ``>`` before them. Each paragraph of a level is
hashed without its white space, case and punctuation. A quoted paragraph links to the latest earlier
message of the same mailbox that holds it as its own text; of several paragraphs, the one whose message is
the earliest decides, so that a short reply given more than once leads to the right one. The message quoted at the first level is the one
replied to. Deeper levels tell the same of the messages quoted before them, where those quote nothing themselves.
Replies are followed up to the thread's start, however little each message quotes. Messages come back in reply
order: sorted by the path of messages from the thread's start to their own.

Null texts are messages without text. A message that quotes nothing known starts a thread.
Repeated rows are handled alike, and a repeated message number counts as one message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.common import staged

#: Stand for a level of quotation and for a paragraph's end while a text is taken apart.
MARK, CUT = "", ""
#: Message numbers that are searched together for the source of a quotation.
SPAN = 1_024


def paragraphs(text: Column) -> Column:
    """An array of paragraphs with their quote ``level``, ``body`` and the ``hash`` of their normalised text (null if it has no letters)."""
    marked = F.regexp_replace(F.regexp_replace(text, f"[{MARK}{CUT}]", ""), "(?m)(?:^|\\G(?<=>|> ))> ?", MARK)
    # A paragraph ends where the next line has another level or is empty.
    cut = F.regexp_replace(marked, f"(?m)^({MARK}*+)([^\\n]*)\\n(?=(?!\\1(?!{MARK}))|{MARK}*+[ \\t]*(?:\\n|\\z))", f"$1$2{CUT}")
    body = lambda p: F.regexp_replace(p, MARK, "")
    plain = lambda p: F.regexp_replace(F.lower(body(p)), "[^\\p{L}\\p{N}]+", "")
    return F.transform(
        F.split(cut, CUT),
        lambda p: F.struct(
            F.length(F.regexp_extract(p, f"^({MARK}*)", 1)).alias("level"),
            body(p).alias("body"),
            F.when(F.length(plain(p)) > 0, F.xxhash64(plain(p))).alias("hash"),
        ),
    )


def earlier_sources(passages: DataFrame) -> DataFrame:
    """The latest message ``source`` before each ``box, at`` that has one of its passages as its own text (``level`` 0).

    The latest one is first sought among the messages of the same span of numbers, then among the
    last ones of earlier spans, so that a passage repeated throughout a mailbox is not sorted in one task.
    """
    own = F.max(F.when(F.col("level") == 0, F.col("at"))).alias("own")
    places = passages.groupBy("box", "hash", "at").agg(own).withColumn("span", F.floor(F.col("at") / SPAN))
    before = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    spans = places.groupBy("box", "hash", "span").agg(F.max("own").alias("own"))
    spans = spans.select("box", "hash", "span", F.max("own").over(before(["box", "hash"], "span")).alias("last"))
    near = places.withColumn("near", F.max("own").over(before(["box", "hash", "span"], "at")))
    return near.join(spans, ["box", "hash", "span"]).select("box", "hash", "at", F.coalesce("near", "last").alias("source")).where("source is not null")


def replies(quoted: DataFrame) -> DataFrame:
    """The message ``reply_to`` that each message ``box, at`` answers, from the ``source`` of its quotations at each ``level``."""
    levels = quoted.groupBy("row", "box", "at", "level").agg(F.min("source").alias("source"))
    chains = levels.groupBy("row", "box", "at").agg(F.sort_array(F.collect_list(F.struct("level", "source"))).alias("chain"))
    answered = lambda q, i: F.struct(F.coalesce(F.get("chain", i - 1)["source"], "at").alias("at"), q["source"].alias("source"), (-i).alias("near"))
    links = chains.select("box", F.explode(F.transform("chain", answered)).alias("link")).select("box", "link.*").where("source < at")
    return links.groupBy("box", "at").agg(F.max_by("source", F.struct("near", "source")).alias("reply_to"))


def thread_paths(answers: DataFrame) -> DataFrame:
    """The ``path`` from the thread's start to each message of ``box, at, reply_to``.

    Each round joins every unfinished path to that of the message before its first one, so the
    paths double in length and a thread takes as many rounds as its depth has binary digits.
    """
    paths = staged(answers.select("box", "at", "reply_to", F.col("reply_to").alias("before"), F.array("at").alias("path")), "thread-paths")
    while not paths.where("before is not null").isEmpty():
        upper = paths.select("box", F.col("at").alias("before"), F.col("before").alias("next"), F.col("path").alias("start"))
        longer = paths.where("before is not null").join(upper, ["box", "before"]).select("box", "at", "reply_to", F.col("next").alias("before"), F.concat("start", "path").alias("path"))
        paths = staged(paths.where("before is null").union(longer), "thread-paths")
    return paths.drop("before")


def link_quotes(messages: DataFrame, mailbox: str = "conv_id", number: str = "turn", text: str = "text") -> DataFrame:
    """Each message's own columns in ``message``, with ``reply_to``, ``path`` and its ``own_text`` without quotations."""
    parts = staged(
        messages.select(F.struct("*").alias("message"))
        .select("message", F.col("message")[mailbox].alias("box"), F.col("message")[number].alias("at"), paragraphs(F.coalesce(F.col("message")[text], F.lit(""))).alias("parts"))
        .withColumn("row", F.monotonically_increasing_id()),
        "message-paragraphs",
    )
    each = parts.select("row", "box", "at", F.explode("parts").alias("p")).select("row", "box", "at", "p.level", "p.hash").where("hash is not null")
    quoted = each.where("level > 0").join(earlier_sources(each), ["box", "hash", "at"])
    messages_once = parts.select("box", "at").where("box is not null and at is not null").distinct()
    paths = thread_paths(messages_once.join(replies(quoted), ["box", "at"], "left"))
    own = F.array_join(F.transform(F.filter("parts", lambda p: p["level"] == 0), lambda p: p["body"]), "\n")
    return parts.join(paths, ["box", "at"], "left").select(
        "message", "reply_to",
        F.coalesce("path", F.array("at")).alias("path"),
        F.trim(F.regexp_replace(own, "\\n{3,}", "\n\n"), F.lit(" \n\t\r")).alias("own_text"),
    )


def reply_ordered(messages: DataFrame) -> DataFrame:
    """Messages of ``conv_id, turn, role, text`` in reply order: ``conv_id, turn, role, reply_to, depth, text``."""
    linked = link_quotes(messages.select("conv_id", "turn", "role", "text"))
    ordered = linked.orderBy("message.conv_id", "path")
    return ordered.select("message.conv_id", "message.turn", "message.role", "reply_to", (F.size("path") - 1).alias("depth"), F.col("own_text").alias("text"))
