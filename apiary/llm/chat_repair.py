"""Repair the order of roles in conversations at the least cost, and render them for training.

In a legal conversation an optional system message comes first, then user and assistant
take turns.  Each given turn may be kept, merged into the message before (same role),
relabelled, or kept behind an inserted empty message.  The cheapest legal sequence is found
by dynamic programming over the role of the last message.

The costs of a stretch of turns form a small table, from the role before it to the role
after it, and tables of neighbouring stretches combine.  So long conversations are cut into
blocks of ``BLOCK`` turns, blocks are joined level by level, and the chosen roles are handed
down again: no task holds a whole conversation.

Defined results: turns go by number, those without one first; exact repeats of a numbered
row count once, while turns without a number all stay, as equal messages may be said twice;
different turns with the same number stay separate, in a fixed order; a NULL text is empty; a
NULL or unknown role is relabelled; a NULL conv_id is a conversation of its own; an empty
table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apiary.llm.storage import stored
from apiary.sources.tables import read_table

BLOCK = 64
ROLES = ("", "system", "user", "assistant")  # the first stands for the start
NEXT = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
LAST = (2, 3)
KEEP, MERGE, RELABEL, INSERT = 0, 1, 2, 3  # each action's cost
ACTIONS = ("keep", "merge", "relabel", "insert")
OPEN, CLOSE = "<|{}|>\n", "<|end|>\n"
NEVER = 1 << 40


@cache
def turn_steps(role: str | None) -> dict[tuple[int, int], tuple[int, int]]:
    """(role before, role after) to (cost, inserted role or 0) for a turn of this role."""
    given = ROLES.index(role) if role in ROLES[1:] else None
    steps: dict[tuple[int, int], tuple[int, int]] = {}
    for before, follow in NEXT.items():
        options = [(before, (MERGE, 0))] if before == given else []
        options += [(after, (KEEP if after == given else RELABEL, 0)) for after in follow]
        options += [(given, (INSERT, middle)) for middle in follow if given in NEXT[middle]]
        for after, step in options:
            steps[before, after] = min(step, steps.get((before, after), step))
    return steps


def turn_costs(role: str | None) -> list[int]:
    """The cost table of one turn, row by row."""
    return [turn_steps(role).get((a, b), (NEVER,))[0] for a in range(4) for b in range(4)]


def _through(tables: list[list[int]], entry: int) -> list[list[int]]:
    """Least cost of each role after 0, 1, ... stretches, from the role ``entry``."""
    costs = [[0 if s == entry else NEVER for s in range(4)]]
    for table in tables:
        last = costs[-1]
        costs.append([min(last[a] + table[4 * a + b] for a in range(4)) for b in range(4)])
    return costs


def joined_costs(tables: list[list[int]]) -> list[int]:
    """The cost table of neighbouring stretches together."""
    return [min(c, NEVER) for entry in range(4) for c in _through(tables, entry)[-1]]


def cheapest_path(tables: list[list[int]], entry: int, exit: int) -> list[int]:
    """The role before each stretch and after the last one."""
    costs, path = _through(tables, entry), [exit]
    for k in range(len(tables) - 1, -1, -1):
        path.append(min(range(4), key=lambda a: costs[k][a] + tables[k][4 * a + path[-1]]))
    return path[::-1]


def _join_up(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in parts:
        yield rows.assign(costs=[joined_costs([list(p["costs"]) for p in below]) for below in rows["below"]])[["conv", "block", "costs"]]


def _hand_down(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in parts:
        out = []
        for conv, below, entry, exit, final in zip(rows["conv"], rows["below"], rows["entry"], rows["exit"], rows["final"]):
            path = cheapest_path([list(p["costs"]) for p in below], entry, exit)
            out += [(conv, p["block"], path[k], path[k + 1], bool(final) and k == len(below) - 1) for k, p in enumerate(below)]
        yield pd.DataFrame(out, columns=["conv", "block", "entry", "exit", "final"])


def _render(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in parts:
        out = []
        for conv, turns, entry, exit, final in zip(rows["conv"], rows["turns"], rows["entry"], rows["exit"], rows["final"]):
            path = cheapest_path([turn_costs(t["role"]) for t in turns], entry, exit)
            for k, turn in enumerate(turns):
                before, after = path[k], path[k + 1]
                cost, middle = turn_steps(turn["role"])[before, after]
                text = turn["text"] or ""
                if cost == MERGE:
                    text = "\n" + text
                else:
                    close = CLOSE if before else ""
                    text = close + (OPEN.format(ROLES[middle]) + CLOSE if middle else "") + OPEN.format(ROLES[after]) + text
                if final and k == len(turns) - 1:
                    text += CLOSE
                out.append((conv, turn["turn"], turn["role"], ACTIONS[cost], ROLES[after], text))
        frame = pd.DataFrame(out, columns=["conv", "turn", "given_role", "action", "role", "rendered"])
        yield frame.astype({"turn": "Int64"})


def repaired_turns(turns: DataFrame) -> DataFrame:
    """One row per turn (conv_id, turn, role, text): the action, the new role and its text.

    The ``rendered`` texts of a conversation, in the order of its turns, join to its
    training text.
    """
    conv = F.coalesce(F.to_json(F.struct(F.col("conv_id").alias("id"))), F.lit("{}"))
    block = F.floor((F.greatest(F.coalesce(F.col("turn"), F.lit(-1)), F.lit(-1)) + 1) / BLOCK)
    rows = turns.select("conv_id", conv.alias("conv"), block.alias("block"), F.col("turn").cast("long").alias("turn"), "role", F.xxhash64("text").alias("hash"), "text")

    # Upwards: cost tables of blocks, until each conversation is one block.
    ordered = lambda *fields: F.sort_array(F.collect_set(F.struct(*fields)))
    no_number = F.col("turn").isNull()
    said = lambda *fields: F.sort_array(F.concat(F.collect_list(F.when(no_number, F.struct(*fields))), F.collect_set(F.when(~no_number, F.struct(*fields)))))
    costs = F.udf(lambda turns: joined_costs([turn_costs(t["role"]) for t in turns]), "array<long>", useArrow=True)
    level = rows.groupBy("conv", "block").agg(said("turn", "role", "hash").alias("turns")).select("conv", "block", costs("turns").alias("costs"))
    levels = [stored(level, "chat-costs")]
    while (levels[-1].agg(F.max("block")).first()[0] or 0) > 0:
        above = levels[-1].groupBy("conv", F.floor(F.col("block") / BLOCK).alias("above")).agg(ordered("block", "costs").alias("below"))
        above = above.withColumnRenamed("above", "block").mapInPandas(_join_up, "conv string, block long, costs array<long>")
        levels.append(stored(above, "chat-costs"))

    # Downwards: the roles before and after each block, from the cheapest legal end.
    best = F.array_min(F.array(*[F.struct(F.get("costs", F.lit(s)).alias("cost"), F.lit(s).alias("role")) for s in LAST]))["role"]
    ends = levels.pop().select("conv", "block", F.lit(0).alias("entry"), best.alias("exit"), F.lit(True).alias("final"))
    for level in reversed(levels):
        below = level.groupBy("conv", F.floor(F.col("block") / BLOCK).alias("above")).agg(ordered("block", "costs").alias("below"))
        ends = below.withColumnRenamed("above", "block").join(ends, ["conv", "block"])
        ends = stored(ends.mapInPandas(_hand_down, "conv string, block long, entry int, exit int, final boolean"), "chat-ends")
    texts = rows.groupBy("conv", "block").agg(said("turn", "role", "hash", "text").alias("turns")).join(ends, ["conv", "block"])
    done = texts.mapInPandas(_render, "conv string, turn long, given_role string, action string, role string, rendered string")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return done.withColumn("conv_id", F.from_json("conv", f"id {kind}")["id"]).select("conv_id", "turn", "given_role", "action", "role", "rendered")


def training_turns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation with legal roles, as rendered turns."""
    return repaired_turns(read_table(spark, tables_dir, "conversations"))
