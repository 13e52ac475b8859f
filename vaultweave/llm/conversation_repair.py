"""Repair of damaged conversations with the cheapest edits.

A sound conversation may open with a system turn; then user and assistant
take turns, and the assistant has the last word. Each turn is kept, given
another role or deleted, and missing turns are inserted. Edits have whole-number
costs, so repairing is finding a shortest path through a lattice: its nodes are
places between turns, together with the role that came last.

An auction finds it. Nodes carry prices, a path grows from its origin along the
best offer, and where no offer is as cheap as the end's price, that price rises
and the path takes a step back. Final prices show every arc that lies on some
shortest path; following these in alphabetical order makes the choice
among equally cheap repairs definite.

Texts stay in Spark's own columns. Only each turn's initial and fault, a letter
each, reach Python.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What a truncated turn that stays adds.
TRUNCATED_COST = 1
SPACE = " \t\n\x0b\f\r"

#: What came last: nothing, or a turn of a system, user or assistant. Which turn with that initial may follow, as the next state.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
#: The turn that a new role or an insertion gives.
GIVEN = [USER, USER, ASSISTANT, USER]
MAY_END = (NOTHING, ASSISTANT)
#: Turns of a lattice whose prices are settled together, from the last turns to the first.
STRETCH = 8


def _arcs(node: int, initials: str, faults: str) -> list[tuple[str, int, int]]:
    """Edit, cost and next node of each arc from ``node``, edits in alphabetical order; node -1 is the end."""
    at, state = divmod(node, 4)
    insert = (INSERT, COSTS[INSERT], 4 * at + GIVEN[state])
    if at == len(initials):
        return [("", 0, -1), insert] if state in MAY_END else [insert]
    arcs = [(DELETE, COSTS[DELETE], node + 4), insert]
    if faults[at] not in "bd":
        more = TRUNCATED_COST if faults[at] == "t" else 0
        if initials[at] in FOLLOWS[state]:
            arcs.append((KEEP, COSTS[KEEP] + more, 4 * at + 4 + FOLLOWS[state][initials[at]]))
        arcs.append((REROLE, COSTS[REROLE] + more, 4 * at + 4 + GIVEN[state]))
    return arcs


def _settled_prices(initials: str, faults: str) -> list[int]:
    """Prices at which no arc costs less than it saves, exact for the first node; the last entry is the end's."""
    n = len(initials)
    prices = [0] * (4 * n + 5)
    after = 4 * n + 4                       # nodes from here on are settled
    for first in [n, *range(n - STRETCH, 0, -STRETCH), *([0] if n else [])]:
        # No way out of the stretch is cheaper than the cheapest node behind it.
        least = min(prices[after:after + 4]) if first < n else 0
        prices[4 * first:after] = [least] * (after - 4 * first)
        for origin in range(4 * first, 4 * first + 4):
            path = [origin]
            while -1 < path[-1] < after:
                node = path[-1]
                offer, best = min((cost + prices[to], to) for _, cost, to in _arcs(node, initials, faults))
                if prices[node] == offer:
                    path.append(best)
                else:
                    prices[node] = offer
                    if len(path) > 1:
                        path.pop()
        after = 4 * first + 4
    return prices


def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits, of equally cheap ones the alphabetically first.

    ``initials`` has the first letter of each turn's role, ``faults`` a letter
    for each turn: b or d where it must go, t where it is truncated.
    """
    prices = _settled_prices(initials, faults)
    path, edits, dead = [0], [], set()
    while path[-1] >= 0:
        node = path[-1]
        for edit, cost, to in _arcs(node, initials, faults):
            if prices[node] == cost + prices[to] and to not in dead:
                path.append(to)
                edits.append(edit)
                break
        else:
            dead.add(path.pop())
            edits.pop()
    return prices[0] - prices[-1], "".join(edits)


def _plan(initials: pa.Array, faults: pa.Array) -> pa.Array:
    rows = []
    for roles, marks in zip(initials.to_pylist(), faults.to_pylist(), strict=True):
        cost, edits = cheapest_edits(roles, marks)
        turns, at, state = [], 0, NOTHING
        for edit in edits:
            if edit != DELETE:
                given = edit != KEEP
                state = GIVEN[state] if given else FOLLOWS[state][roles[at]]
                turns.append({"turn": None if edit == INSERT else at, "role": ("", "system", "user", "assistant")[state] if given else None})
            at += edit != INSERT
        rows.append({"cost": cost, "edits": edits, "turns": turns})
    return pa.array(rows, pa.struct([("cost", pa.int64()), ("edits", pa.string()),
                                     ("turns", pa.list_(pa.struct([("turn", pa.int32()), ("role", pa.string())])))]))


def _last_sign(text: Column) -> Column:
    return F.right(F.rtrim(text, F.lit(SPACE)), F.lit(1))


def _marked(turns: DataFrame, conversation: str) -> DataFrame:
    """``turns`` with ``fault``: b(lank), d(uplicate), t(runcated) or -; and ``nth``, 1 for the first of equal turns."""
    same = Window.partitionBy(conversation, "role", F.md5("text")).orderBy(F.col("turn").asc_nulls_first())
    last = _last_sign(F.col("text"))
    # Partitioned by conversation, rows need not move again to be numbered and gathered.
    return turns.repartition(conversation).withColumn("nth", F.row_number().over(same)).withColumn(
        "fault", F.when(last == "", "b").when(F.col("nth") > 1, "d").when(~last.isin(".", "!", "?"), "t").otherwise("-"))


def repair_conversations(turns: DataFrame, every: DataFrame | None = None, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and the ``repaired`` turns (``role``, ``text``).

    ``turns`` has the columns ``conversation``, ``turn``, ``role`` and ``text``;
    others are ignored. Turns are taken by number, nulls first, then by role
    and text; a null role or text is empty. ``gaps`` counts missing numbers
    between the smallest and the greatest; ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault, ``illegal`` neighbours that
    may not follow each other. ``cost`` and ``audit`` (a letter per edit) state the edits.
    ``every`` may name conversations to report even if they have no turns.
    A conversation is gathered in one row, which holds its texts anyway.
    """
    given = turns.select(conversation, "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                         F.lit(True).alias("there"))
    if every is not None:
        none = every.select(conversation).distinct()
        given = given.unionByName(none.withColumn("there", F.lit(False)), allowMissingColumns=True)
    entry = F.when(F.col("there"), F.struct("turn", "role", "text", "nth", "fault"))
    rows = (_marked(given, conversation).groupBy(conversation).agg(F.sort_array(F.collect_list(entry)).alias("_turns"))
            .withColumn("_initials", F.transform("_turns", lambda t: F.coalesce(F.nullif(F.left(t.role, F.lit(1)), F.lit("")), F.lit("?"))))
            .withColumn("_faults", F.array_join(F.col("_turns.fault"), "")))
    plan = F.arrow_udf(_plan, "cost long, edits string, turns array<struct<turn:int,role:string>>")
    planned = rows.withColumn("_plan", plan(F.array_join("_initials", ""), F.col("_faults")))
    numbers = F.array_compact(F.col("_turns.turn"))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers)), F.lit(0))
    pairs = F.zip_with("_initials", F.slice("_initials", F.lit(2), F.greatest(F.size("_initials") - 1, F.lit(0))), lambda a, b: F.concat(a, b))
    repaired = F.transform("_plan.turns", lambda p: F.struct(
        F.coalesce(p.role, F.get("_turns", p.turn).role).alias("role"), F.coalesce(F.get("_turns", p.turn).text, F.lit("")).alias("text")))
    return planned.select(
        conversation, gaps.cast("long").alias("gaps"),
        *((F.length("_faults") - F.length(F.replace("_faults", F.lit(letter), F.lit("")))).cast("long").alias(name)
          for name, letter in (("blank", "b"), ("duplicate", "d"), ("truncated", "t"))),
        F.size(F.filter(pairs, lambda p: p.isNotNull() & ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        F.col("_plan.cost").alias("cost"), F.col("_plan.edits").alias("audit"), repaired.alias("repaired"))
