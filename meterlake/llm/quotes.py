"""Conversations rebuilt from the messages that replies quote.

Mail and forum replies repeat earlier messages behind ``>`` marks, one mark per
level.  Each quoted passage is normalised and hashed like the text that messages
wrote themselves, so a join finds the original.  Replies are then put under
their originals, and the quotes are dropped.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.arrow import map_texts, rows_of
from meterlake.llm.components import connected_components
from meterlake.session import shared_dir

MARKS = re.compile(r"(?:[ \t]*>)+ ?")
PARTS = 64  # ranges of ids
BLANK_LINE = re.compile(r"\n\s*\n")
#: Lines that introduce a quote, in English, German, French and Spanish.
INTRODUCTION = re.compile(r"(On|Am|Le|El) .{1,200}(wrote|schrieb.*|a écrit|escribió) ?:\s*")


def split_levels(text: str | None) -> list[list[str]]:
    """The runs of lines that a message wrote itself, followed by those quoted at each deeper level.

    A level that is skipped has no runs.  A run ends where the level changes.
    """
    levels: list[list[list[str]]] = [[[]]]
    before = 0
    for line in (text or "").split("\n"):
        marks = MARKS.match(line)
        level = marks[0].count(">") if marks else 0
        if level != before:
            above = levels[before][-1]
            if level > before and above and INTRODUCTION.fullmatch(above[-1].strip()):
                above.pop()
            levels.extend([] for _ in range(level + 1 - len(levels)))
            levels[level].append([])
            before = level
        levels[level][-1].append(line[marks.end() :] if marks else line)
    return [["\n".join(run) for run in runs] for runs in levels]


def passages_of(runs: list[str]) -> list[str]:
    """The runs of a level and the paragraphs in them, without those that have no text."""
    return [p for run in runs for p in (run, *BLANK_LINE.split(run)) if p.strip()]


def passage_hash(*passages: str) -> bytes | None:
    """A hash of passages that ignores case and white space; None if the first has no text."""
    words = [" ".join(p.lower().split()) for p in passages]
    return xxhash.xxh3_128_digest("\n".join(words).encode()) if words[0] else None


def hashes_of(runs: list[str], whole: str, deeper: str) -> list[bytes]:
    """Hashes of a level's text with the text one level deeper, of the text alone, and of its parts; none without text."""
    if not whole.strip():
        return []
    return list(dict.fromkeys([passage_hash(whole, deeper), *map(passage_hash, dict.fromkeys([whole, *passages_of(runs)]))]))


def conversation_starts(parents: DataFrame) -> DataFrame:
    """The first message above every reply, as ``id`` and ``conversation_id``.

    ``parents`` has one ``parent_id`` per ``id``.  In each pass a message takes
    over where its present start points to, so the way up halves every time.
    Messages that have arrived take no part in later passes.
    """
    rising = starts = parents.select("id", F.col("parent_id").alias("conversation_id"))
    arrived = starts.limit(0)
    while True:
        above = starts.select(F.col("id").alias("conversation_id"), F.col("conversation_id").alias("higher"))
        step = (
            rising.join(above, "conversation_id", "left")
            .select("id", F.coalesce("higher", "conversation_id").alias("conversation_id"), F.col("higher").isNotNull().alias("moved"))
            .checkpoint()
        )
        arrived = arrived.unionByName(step.where(~F.col("moved")).drop("moved"))
        rising = step.where("moved").drop("moved")
        if rising.isEmpty():
            return arrived
        starts = arrived.unionByName(rising)


def joined_conversations(starts: DataFrame, links: DataFrame) -> DataFrame:
    """Conversations that further ``links`` between messages join, as ``first`` and the smaller ``joined``.

    ``starts`` has the first message above every reply, ``links`` the columns ``id`` and ``other``.
    """
    ends = links
    for end in links.columns:
        above = starts.select(F.col("id").alias(end), F.col("conversation_id").alias("start"))
        ends = ends.join(above, end, "left").withColumn(f"{end}_start", F.coalesce("start", end)).drop("start")
    return connected_components(ends.select("id_start", "other_start")).toDF("first", "joined")


def id_parts(messages: DataFrame) -> Column:
    """Which of ``PARTS`` ranges an ``id`` falls into, so that no hash or conversation is ever one task's work."""
    least, most = messages.agg(F.min("id"), F.max("id")).first()
    return F.coalesce(F.width_bucket("id", F.lit(least), F.lit(most), F.lit(PARTS)), F.lit(0)).alias("part")


def nearest_originals(originals: DataFrame, asked: DataFrame, in_part: Column) -> DataFrame:
    """The ``original`` of every quote: the last message before it that holds its hash, as its whole text if there is one.

    ``single`` tells whether only one message has the hash.  Within a range of
    ids a window finds the last original so far; a summary row per hash and range
    carries those of earlier ranges on.
    """
    rows = originals.unionByName(asked, allowMissingColumns=True).select("*", in_part)
    # At the same id quotes come first, as no message answers itself.
    so_far = Window.partitionBy("hash", "part").orderBy("id", F.col("any").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy("hash")
    before = everywhere.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("hash", "part").agg(F.min("any").alias("first"), F.max("any").alias("any"), F.max("whole").alias("whole")).select(
        "hash",
        "part",
        (F.min("first").over(everywhere) == F.max("any").over(everywhere)).alias("single"),
        *(F.max(c).over(before).alias(f"before_{c}") for c in ("whole", "any")),
    )
    near = rows.select("*", *(F.max(c).over(so_far).alias(f"near_{c}") for c in ("whole", "any"))).where(F.col("level").isNotNull())
    original = F.coalesce("near_whole", "before_whole", "near_any", "before_any").alias("original")
    return near.join(parts, ["hash", "part"]).select("id", "place", "level", "deeper", "single", original)


def with_positions(messages: DataFrame, in_part: Column) -> DataFrame:
    """Adds ``position``: 1, 2, 3 and so on through each conversation, every reply after what it answers."""
    rows = messages.select("*", in_part)
    sizes = rows.groupBy("conversation_id", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("conversation_id").orderBy("part")) - F.col("n")
    sizes = sizes.select("conversation_id", "part", before.alias("before"))
    place = F.row_number().over(Window.partitionBy("conversation_id", "part").orderBy("id"))
    placed = rows.withColumn("place", place).alias("message")
    # Messages without an id have no conversation either, and are numbered together.
    same = F.col("message.conversation_id").eqNullSafe(F.col("size.conversation_id")) & (F.col("message.part") == F.col("size.part"))
    position = (F.col("before") + F.col("place")).alias("position")
    return placed.join(sizes.alias("size"), same).select(*(f"message.{c}" for c in messages.columns), position)


def link_quotes(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """Put every message into its conversation, without the text it quotes.

    Returns one row per message row: its id, ``parent_id`` (the message it
    answers, or null), ``conversation_id`` (the smallest id among all messages
    linked by quotes), ``own_text`` and ``position``, its place in the
    conversation, where every reply comes after what it answers.  Ids are
    integers that grow with time: a message only answers one with a smaller id.

    A quote names its original by all text quoted at its level together with the
    text quoted one level deeper, by the text of its level alone, or by a single
    run or paragraph, as replies leave out parts and write between others.
    Quotes that only one message fits, or one with the same deeper quotes, go
    before ambiguous ones, then shallower levels before deeper ones.  The first
    quote in that order that finds an earlier message gives the parent.  Further
    originals join their conversations to the reply's if nothing else fits their
    quotes.  Among messages that cannot be told apart, the last one before
    the reply is the original.  Quotes without an original, null and empty texts, and messages
    that quote nothing start conversations of their own.  Repeated rows give
    repeated result rows.
    """
    shared_dir(messages.sparkSession)
    rows = rows_of(messages, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()

    def each():
        def work(batch: pa.RecordBatch) -> dict:
            out: dict = {"id": batch.column("id"), "own_text": [], "own": [], "quotes": []}
            for text in batch.column("text"):
                levels = split_levels((text.as_py() or b"").decode(errors="replace"))
                whole = ["\n".join(runs) for runs in levels] + [""]
                out["own_text"].append(whole[0].strip())
                out["own"].append(hashes_of(levels[0], *whole[:2]))
                quotes = []
                for k in range(1, len(levels)):
                    found = hashes_of(levels[k], *whole[k : k + 2])
                    deeper = bool(whole[k + 1].strip())
                    quotes += [{"hash": h, "level": k, "deeper": deeper and not i} for i, h in enumerate(found)]
                out["quotes"].append(quotes)
            return out

        return work

    parsed = map_texts(rows, f"id {kind}, own_text string, own array<binary>, quotes array<struct<hash: binary, level: int, deeper: boolean>>", each)
    hashes = parsed.drop("own_text").checkpoint()
    in_part = id_parts(hashes)
    # The first hash of a text covers the quotes below it and the second the whole text; the others are parts.
    own = hashes.select("id", F.posexplode("own").alias("place", "hash")).groupBy("hash", "id").agg(F.min("place").alias("place"))
    originals = own.select("hash", "id", F.col("id").alias("any"), F.when(F.col("place") < 2, F.col("id")).alias("whole"))
    asked = hashes.select("id", F.posexplode("quotes").alias("place", "quote")).select("id", "place", "quote.*")
    found = (
        nearest_originals(originals, asked, in_part)
        .where(F.col("original").isNotNull())
        .groupBy("id")
        .agg(
            F.min(F.struct(~(F.col("single") | F.col("deeper")), "place", "original"))["original"].alias("parent_id"),
            F.collect_set(F.when(F.col("single"), F.struct("level", "original"))).alias("others"),
            F.collect_set(F.when(F.col("deeper"), F.col("level"))).alias("known"),
        )
        # An original with the same deeper quotes has their links itself.
        .select("id", "parent_id", F.filter("others", lambda x: (x["original"] != F.col("parent_id")) & ~F.array_contains("known", x["level"] - 1)).alias("others"))
        .checkpoint()
    )
    parents = found.select("id", "parent_id")
    groups = conversation_starts(parents)
    linked = (
        parsed.select("id", "own_text")
        .join(parents, "id", "left")
        .join(groups, "id", "left")
        .select("id", "parent_id", F.coalesce("conversation_id", "id").alias("conversation_id"), "own_text")
    )
    links = found.select("id", F.explode("others.original").alias("other"))
    if not links.isEmpty():
        joined = joined_conversations(groups, links)
        linked = linked.join(joined, F.col("conversation_id") == F.col("first"), "left").withColumn("conversation_id", F.coalesce("joined", "conversation_id"))
    return with_positions(linked.select("id", "parent_id", "conversation_id", "own_text"), in_part).withColumnRenamed("id", id_col)
