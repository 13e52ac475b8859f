"""Places of a pattern's matches in a text, with built-in column functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int,score:double,value:string>"


#: Characters on each side of a match that are its context.
NEAR = 40
#: Results gathered in one array before they are put with the others.
BLOCK = 100


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def scanned(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """The results (of type ``kind``) of ``step(state, item)``, which gives the next state and a result, for all ``items`` in order.

    Adding to an array copies it. So results are gathered in blocks, and the time
    grows with the number of items, not with its square.
    """
    def one(acc: Column, item: Column) -> Column:
        state, result = step(acc.state, item)
        return F.struct(state.alias("state"), F.concat(acc.found, F.array(result).cast(f"array<{kind}>")).alias("found"))

    def block(acc: Column, items: Column) -> Column:
        begin = F.struct(acc.state.alias("state"), F.array().cast(f"array<{kind}>").alias("found"))
        return bound(F.aggregate(items, begin, one), lambda own: F.struct(
            own.state.alias("state"), F.concat(acc.blocks, F.array(own.found)).alias("blocks")))

    def blocks(items: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int")),
                           lambda n: F.slice(items, n * BLOCK + 1, F.lit(BLOCK)))

    begin = F.struct(start.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("blocks"))
    cut = bound(items, lambda own: F.when(F.size(own) > 0, blocks(own)).otherwise(F.array(own)))
    return F.flatten(F.aggregate(cut, begin, block, lambda acc: acc.blocks))


def _contexts(gaps: Column, forward: bool) -> Column:
    """For each text between matches, it and those before it without the matches, as far as ``NEAR`` characters go.

    What only separates the items of a list takes no room, so a label holds for
    all of them. Backward, ``gaps`` are in reverse order, and words that lead up
    to a further match, as in ``, ssn 1``, are left to that one.
    """
    def step(state: Column, gap: Column) -> tuple[Column, Column]:
        if forward:
            own, joined = gap, F.substring(F.concat(state.near, F.lit(" "), F.substring(gap, -NEAR, NEAR)), -NEAR, NEAR)
        else:
            leads = state.begun & (F.length(gap) <= 2 * NEAR)
            own = F.when(leads, F.regexp_replace(gap, r"[^,;.)\n]++$", "")).otherwise(gap)
            joined = F.substring(F.concat(F.substring(own, 1, NEAR), F.lit(" "), state.near), 1, NEAR)
        separates = (F.length(own) <= NEAR) & own.rlike(r"^[^\p{L}\p{N}]*+(?:(?:and|or)[^\p{L}\p{N}]++)?+$")
        near = F.when(separates, state.near).otherwise(joined)
        return F.struct(near.alias("near"), F.lit(True).alias("begun")), near

    return scanned(gaps, F.struct(F.lit("").alias("near"), F.lit(False).alias("begun")), step, "string")


def found_spans(text: Column, kind: str, pattern: str, score: Callable[[Column], Column] | None = None,
                valid: Callable[[Column], Column] | None = None) -> Column:
    """The leftmost, non-overlapping matches of ``pattern`` for which ``valid`` holds, in order.

    ``score`` gets the text near a match, before and after it, without other matches. Starts and
    ends count characters; the end is exclusive.
    """
    between, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    near = F.array().cast("array<string>")
    if score:
        after = F.reverse(_contexts(F.reverse(between), False))
        near = F.zip_with(_contexts(between, True), F.slice(after, F.lit(2), F.size(matches)), lambda a, b: F.concat(a, F.lit("\n"), b))
    pairs = F.zip_with(between, matches, lambda gap, m: F.struct(gap.alias("gap"), m.alias("m")))
    pairs = F.filter(F.zip_with(pairs, near, lambda p, n: F.struct(p.gap.alias("gap"), p.m.alias("m"), n.alias("near"))),
                     lambda p: p.m.isNotNull())

    def step(at: Column, p: Column) -> tuple[Column, Column]:
        start = at + F.length(p.gap)
        end = start + F.length(p.m)
        return end, F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                             (score(p.near) if score else F.lit(1.0)).alias("score"), p.m.alias("value"))

    spans = scanned(pairs, F.lit(0), step, SPAN)
    return F.filter(spans, lambda s: valid(s.value)) if valid else spans


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")
