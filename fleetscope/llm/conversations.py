"""Repair of conversations that lost their structure.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. The cheapest edits that make one sound are found by
iterative deepening: a depth-first search tries the edits in alphabetical order
under a bound on their cost, which rises until a search succeeds. What failed
with some budget left isn't searched again with as little. The first success
costs least and is the alphabetically first among its equals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type as arrow_type

from fleetscope.llm.common import slices, stored

BLANKS = " \t\n\x0b\f\r"
INSERT, REROLE, DELETE, TRUNCATED = 2, 2, 3, 1
#: What may follow each last role; nothing has been kept yet at the start.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: The role that an inserted or changed turn gets.
FORCED = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: Turns searched together. Longer conversations are put together from such runs.
RUN = 32
LOST = 10**15  # cost of what can't be reached


def least_cost(turn: str) -> int:
    """What a turn costs at least, whatever stands around it. See ``cheapest_run`` for the letters."""
    if turn == "-":
        return DELETE
    return min(DELETE, (turn.lower() == "x") * REROLE + turn.isupper() * TRUNCATED)


@lru_cache(maxsize=100_000)
def cheapest_run(turns: str, before: str, after: str | None) -> tuple[int, str] | None:
    """Cheapest edits of some turns and their cost; None if no edits lead there.

    ``turns`` has a letter for each turn: the role's initial, ``x`` for another
    role, a capital for a truncated turn, ``-`` for one that must go. ``before``
    is the last role kept before them. ``after`` is the last one to keep; None
    stands for the end of the conversation. Only there may an insertion be the
    last edit, so that a conversation's edits can be split in one way only.
    """
    rest = [0]
    for turn in reversed(turns):
        rest.append(rest[-1] + least_cost(turn))
    rest.reverse()
    failed: dict[tuple[int, str], int] = {}

    def search(i: int, role: str, budget: int) -> str | None:
        if i == len(turns) and (role in ("", "a") if after is None else role == after):
            return ""
        if budget < rest[i] or budget <= failed.get((i, role), -1):
            return None
        steps = []
        if i < len(turns):
            turn, extra = turns[i].lower(), turns[i].isupper() * TRUNCATED
            steps.append(("D", i + 1, role, DELETE))
        if i < len(turns) or after is None:
            steps.append(("I", i, FORCED[role], INSERT))
        if i < len(turns) and turn != "-":
            if turn in FOLLOWERS[role]:
                steps.append(("K", i + 1, turn, extra))
            steps.append(("R", i + 1, FORCED[role], REROLE + extra))
        for edit, place, last, cost in steps:
            if cost <= budget and (found := search(place, last, budget - cost)) is not None:
                return edit + found
        failed[i, role] = budget
        return None

    # Two insertions lead from any role to any but the system's and the start.
    for bound in range(rest[0], DELETE * len(turns) + 2 * INSERT + 1):
        if (edits := search(0, before, bound)) is not None:
            return bound, edits
    return None


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that make a conversation sound.

    The letters are D (delete), I (insert), K (keep) and R (change the role). The
    time grows with the number of turns: runs of ``RUN`` turns are searched for
    each last role before and after them, and the cheapest chain of runs is taken.
    """
    runs = [turns[at:at + RUN] for at in range(0, len(turns), RUN)] or [""]
    ahead = [{role: (cheapest_run(runs[-1], role, None) or (LOST,))[0] for role in FOLLOWERS}]
    for run in reversed(runs[:-1]):
        ahead.append({role: min((found[0] + ahead[-1][last] for last in FOLLOWERS
                                 if (found := cheapest_run(run, role, last))), default=LOST) for role in FOLLOWERS})
    cost, role, edits = ahead[-1][""], "", []
    for run in runs[:-1]:
        left = ahead.pop()[role]
        chain, role = min((found[1], last) for last in FOLLOWERS
                          if (found := cheapest_run(run, role, last)) and found[0] + ahead[-1][last] == left)
        edits.append(chain)
    return cost, "".join(edits) + cheapest_run(runs[-1], role, None)[1]


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of some batches, a few at a time."""
    for batch in slices(batches):
        yield from batch.to_pylist()


def batches_of(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Batches of a few rows each."""
    rows = iter(rows)
    while some := list(islice(rows, 512)):
        yield pa.RecordBatch.from_pylist(some, schema)


def conversation_edits(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation in ``turns(conv_id, turn, role, text)``.

    Turns stand in the order of ``turn`` (nulls first), then role and text. A null
    role or text counts as one space. A turn is ``blank`` without any visible
    character, else ``duplicate`` if the conversation had the same role and text
    before, else ``truncated`` if it doesn't end in one of ``.!?``. ``gaps``
    counts missing turn numbers, ``illegal`` neighbours whose roles can't follow
    each other. Keeping a turn is free, changing its role costs 2, deleting it 3
    (blank and duplicate ones must go) and inserting an empty one 2; truncated
    turns that stay cost 1 each. ``edits`` has a letter for each edit. Turns with
    a null ``conv_id`` are one conversation; other columns are ignored.

    A task reads a conversation turn by turn and keeps a letter of each, as the
    result does, so very long conversations and texts fit.
    """
    text, role = (F.coalesce(c, F.lit(" ")) for c in ("text", "role"))
    stripped = F.rtrim("text", F.lit(BLANKS))
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    # The rows of a conversation already lie together, so the window needs no exchange of its own.
    rows = (turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).repartition("conv_id")
            .withColumn("fault", F.when(stripped == "", "blank").when(F.row_number().over(copies) > 1, "duplicate")
                        .when(~F.right(stripped, F.lit(1)).isin(".", "!", "?"), "truncated"))
            .sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "turn", F.substring("role", 1, 1).alias("role"), "fault"))

    def describe(conv_id, rows: Iterable[dict]) -> dict:
        letters, counts = bytearray(), dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        first = last = before = None
        distinct = 0
        for row in rows:
            role, fault, turn = row["role"], row["fault"], row["turn"]
            letter = role if role in ("s", "u", "a") else "x"
            letters += {None: letter, "truncated": letter.upper()}.get(fault, "-").encode()
            if fault:
                counts[fault] += 1
            counts["illegal"] += before is not None and before + role not in ("su", "ua", "au")
            before = role
            if turn is not None:
                first = turn if first is None else first
                distinct += turn != last
                last = turn
        cost, edits = cheapest_edits(letters.decode())
        return {"conv_id": conv_id, "gaps": last - first + 1 - distinct if distinct else 0, **counts, "cost": cost, "edits": edits}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (describe(key, group) for key, group in groupby(rows_of(batches), lambda row: row["conv_id"]))
        yield from batches_of(found, arrow)

    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    key = rows.schema["conv_id"].dataType
    arrow = pa.schema([("conv_id", arrow_type(key)), *[(name, pa.int64()) for name in numbers], ("edits", pa.string())])
    return rows.mapInArrow(run, f"conv_id {key.simpleString()}, {', '.join(f'{n} long' for n in numbers)}, edits string")


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """``(conv_id, place, role, text)``: the conversations after their ``edits``, see ``conversation_edits``.

    Inserted turns have an empty text. Each partition holds whole conversations
    in order. One without turns after its edits has no rows.
    """
    text, role = (F.coalesce(c, F.lit(" ")) for c in ("text", "role"))
    both = edits.select("conv_id", "edits").unionByName(
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text")), allowMissingColumns=True)
    # A conversation's edits come before its turns.
    rows = (both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("edits").asc_nulls_last(), "turn", "role", "text")
            .drop("turn"))

    def repair(conv_id, rows: Iterator[dict]) -> Iterator[dict]:
        last, place = "", 0
        for edit in next(rows)["edits"]:
            turn = {"text": ""} if edit == "I" else next(rows)
            if edit == "D":
                continue
            role = turn["role"] if edit == "K" else ROLES[FORCED[last]]
            yield {"conv_id": conv_id, "place": place, "role": role, "text": turn["text"]}
            last, place = role[0], place + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(rows_of(batches), lambda row: row["conv_id"])
        yield from batches_of((turn for key, group in groups for turn in repair(key, group)), arrow)

    key = rows.schema["conv_id"].dataType
    arrow = pa.schema([("conv_id", arrow_type(key)), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    return rows.mapInArrow(run, f"conv_id {key.simpleString()}, place long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` over the lines ``role:text`` of conversations in order, as ``repaired_turns`` returns them."""

    def digest(rows: Iterable[dict]) -> str:
        found = hashlib.sha256()
        for row in rows:
            found.update(f"{chr(10) * (row['place'] > 0)}{row['role']}:{row['text']}".encode())
        return found.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(rows_of(batches), lambda row: row["conv_id"])
        yield from batches_of(({"conv_id": key, "sha256": digest(group)} for key, group in groups), arrow)

    key = repaired.schema["conv_id"].dataType
    arrow = pa.schema([("conv_id", arrow_type(key)), ("sha256", pa.string())])
    return repaired.mapInArrow(run, f"conv_id {key.simpleString()}, sha256 string")


def repair_report(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults, edits and the repaired text's digest of every conversation in ``conv_ids(conv_id)``.

    A conversation that has no turns left has no faults and an empty text. See
    ``conversation_edits`` for the columns; its ``edits`` are called ``audit`` here.
    """
    edits = stored(conversation_edits(turns), "conversation-edits")
    digests = conversation_digests(repaired_turns(turns, edits))
    found = conv_ids.select("conv_id").distinct()
    for part in (edits, digests):
        part = part.withColumnRenamed("conv_id", "_conv_id")
        found = found.join(part, F.col("conv_id").eqNullSafe(F.col("_conv_id")), "left").drop("_conv_id")
    numbers = [F.coalesce(c, F.lit(0).cast("long")).alias(c)
               for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select("conv_id", *numbers, F.coalesce("edits", F.lit("")).alias("audit"),
                        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
