"""Personal data in texts: patterns propose spans, checksums and limits confirm
them, and words near a span raise its score.

Only built-in column functions are used. A pattern's places come from the
lengths of its matches and of the text between them. Patterns are written so
that no text, however long or odd, makes them go over the same characters
again and again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave.llm.spans import BLOCK, SPAN, bound, found_spans, scanned

_PART = r"0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]?)"


#: Characters of an account number, by country (ISO 13616).
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "PT ST", 26: "IS TR", 27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC",
}
#: The country fixes the length, so a number ends where it ends, whatever capitals or digits follow.
_IBAN = "|".join(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_LENGTHS.items())


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"[^0-9]", "")


def _mod_97(value: Column) -> Column:
    """Whether an account number's check digits are right: letters count 10 to 35, the first four signs go last."""
    plain = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))

    def add(rest: Column, sign: Column) -> Column:
        number = F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), sign) - 1
        return (rest * F.when(number > 9, 100).otherwise(10) + number) % 97

    return F.aggregate(F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: how it looks, what confirms it and what raises its score."""

    name: str
    pattern: str
    hint: str                 # some text that every match needs; looked for first
    score: float
    context: str              # words which, shortly before or after a span, add 0.3
    valid: object = None      # match text -> Column


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", r"@", 0.7,
         r"(?i)mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", 0.6, r"(?i)\bip\b|address|host|server",
         lambda m: m.rlike(rf"^{_PART}\.{_PART}\.{_PART}\.{_PART}$")),
    Kind("card", r"[0-9](?:[ -]?[0-9]){12,}+", r"[0-9](?:[ -]?[0-9]){12}", 0.7, r"(?i)card|visa|payment|credit",
         lambda m: F.length(_digits(m)).between(13, 19) & F.call_function("luhn_check", _digits(m))),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", 0.6, r"(?i)phone|call|tel|mobile|fax",
         lambda m: F.length(_digits(m)).between(9, 15)),
    Kind("iban", rf"(?<![A-Za-z0-9])(?:{_IBAN})(?![A-Za-z0-9])", r"[A-Z]{2}[0-9]{2}", 0.7, r"(?i)iban|account|bank", _mod_97),
    # Nothing in these digits can be checked, so they count only next to a word that names them.
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"[0-9]-[0-9]{2}-[0-9]", 0.3,
         r"(?i)\bssns?\b|social security|tax id"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def personal_spans(text: Column, threshold: float = 0.5) -> Column:
    """All spans of personal data in ``text``, by kind as in ``KINDS`` and then by start.

    A span has its kind, start and end (in characters, the end exclusive), and
    a score from 0 to 1. A null or empty text has none. Spans of different
    kinds may overlap.
    """
    parts = []
    for kind in KINDS:
        def score(near: Column, kind: Kind = kind) -> Column:
            return F.lit(kind.score) + F.when(near.rlike(kind.context), 0.3).otherwise(0.0)

        spans = F.filter(found_spans(text, kind.name, kind.pattern, score, kind.valid), lambda s: s.score >= threshold)
        parts.append(F.when(text.rlike(kind.hint), spans).otherwise(F.array().cast(f"array<{SPAN}>")))
    return F.concat(*parts)


def find_personal_data(docs: DataFrame, column: str = "text", into: str = "personal_data") -> DataFrame:
    """``docs`` with a further column ``into``, the spans of personal data in ``column``.

    A column of that name is replaced. Rows are neither dropped nor merged.
    """
    return docs.withColumn(into, personal_spans(F.coalesce(F.col(column), F.lit(""))))


def redact(docs: DataFrame, column: str = "text") -> DataFrame:
    """``docs`` with each span of personal data in ``column`` replaced by its kind, as ``<EMAIL>``.

    Of overlapping spans the first, and of those the longest, names the place.
    A null text stays null.
    """
    ordered = F.array_sort(F.col("_spans"), lambda a, b: F.coalesce(
        F.nullif(a.start - b.start, F.lit(0)), b.end - a.end))

    def step(at: Column, span: Column) -> tuple[Column, Column]:
        # What a span leaves of the text before it, and its own end; one within an earlier span leaves nothing.
        mark = F.when(span.start >= at, F.concat(F.lit("<"), F.upper(span.kind), F.lit(">")))
        return F.greatest(at, span.end), F.struct(at.alias("at"), span.start.alias("start"), F.greatest(at, span.end).alias("end"), mark.alias("mark"))

    def rewritten(cuts: Column) -> Column:
        # Places in a long text are slow to find, so a part of it is taken out for each block of spans.
        begin = F.get(cuts, F.lit(0)).at
        part = F.substring(F.col(column), begin + 1, F.element_at(cuts, -1).end - begin)
        return bound(part, lambda own: F.array_join(F.transform(cuts, lambda c: F.when(c.mark.isNotNull(), F.concat(
            F.substring(own, c.at - begin + 1, c.start - c.at), c.mark)).otherwise("")), ""))

    built = bound(scanned(ordered, F.lit(0), step, "struct<at:int,start:int,end:int,mark:string>"), lambda cuts: F.concat(
        F.array_join(F.transform(F.sequence(F.lit(0), F.floor((F.size(cuts) - 1) / BLOCK).cast("int")),
                                 lambda n: rewritten(F.slice(cuts, n * BLOCK + 1, F.lit(BLOCK)))), ""),
        F.substring(F.col(column), F.element_at(cuts, -1).end + 1, F.length(column))))
    marked = find_personal_data(docs, column, "_spans")
    return marked.withColumn(column, F.when(F.size("_spans") > 0, built).otherwise(F.col(column))).drop("_spans")
