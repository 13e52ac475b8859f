"""Secrets in texts: known forms, and strings too random to be anything else.

Known forms are assignments to names such as ``password``, access key ids and
long hexadecimal runs. Any other long run of letters and digits is put to a
battery of randomness tests over the alphabet it seems to be written in:
chi-squared for even use of the alphabet, a runs test about the alphabet's
middle, and lag-one serial correlation. The runs that the battery rejects as
not random are ordinary strings (paths, identifiers, words); how strict it may
be follows from controlling the share of false rejections among all runs of
about the same length, over the whole table. What is left is reported.

Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave.llm.spans import found_spans
from vaultweave.session import cut_lineage

KNOWN_KINDS = ("assign", "access", "hex")
ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]++"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"
#: Slashes belong to a string unless it follows a dot or another slash, as within addresses and paths; there, each part is taken alone.
RUN = r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+][A-Za-z0-9+/]{19,}+(?![_-])|(?<![A-Za-z0-9+_-])[A-Za-z0-9+_-]{20,}+"

_DIGITS = "0123456789"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ALPHABETS = {
    "base16": _DIGITS + "abcdef",
    "base32": _UPPER + "234567",
    "base36": _DIGITS + _UPPER.lower(),
    "base62": _DIGITS + _UPPER + _UPPER.lower(),
    "base64": _UPPER + _UPPER.lower() + _DIGITS + "+/",
    "base64url": _UPPER + _UPPER.lower() + _DIGITS + "-_",
}
#: Tests' p-values are counted in steps of a twentieth of a power of ten.
STEPS = 20
#: Lengths are classed by half powers of two; this class takes all beyond.
LONGEST_CLASS = 40


def _tail(z: Column) -> Column:
    """Chance that a standard normal value is above z; the error is below 0.0002."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(700.0))))


def _battery(value: Column, alphabet: str) -> Column:
    """Smallest of the three tests' p-values, times three."""
    k, n = len(alphabet), F.length(value).cast("double")
    squares = F.aggregate(F.array(*(F.lit(c) for c in alphabet)), F.lit(0.0), lambda acc, c: acc + F.pow(
        n - F.length(F.replace(value, c, F.lit(""))), F.lit(2)))
    uneven = (squares * k / n - n - (k - 1)) / F.sqrt(2.0 * (k - 1) * (n - 1) / n)
    # Places in the alphabet, moved so that their mean is 0.
    places = F.transform(F.filter(F.split(value, ""), lambda c: c != ""),
                         lambda c: (F.instr(F.lit(alphabet), c) - (k + 1) / 2).cast("double"))
    start = F.struct(F.lit(0.0).alias("last"), F.lit(0.0).alias("products"), F.lit(0.0).alias("changes"))

    def step(acc: Column, x: Column) -> Column:
        product = acc["last"] * x
        return F.struct(x.alias("last"), (acc.products + product).alias("products"),
                        (acc.changes + F.when(product < 0, 1.0).otherwise(0.0)).alias("changes"))

    def finish(s: Column) -> Column:
        serial = F.abs(s.products) / ((k * k - 1) / 12) / F.sqrt(n - 1)
        runs = F.abs(s.changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        return F.least(F.lit(1.0), 3 * F.least(_tail(uneven), 2 * _tail(serial), 2 * _tail(runs)))

    return F.aggregate(places, start, step, finish)


def randomness(value: Column) -> Column:
    """The p-value of ``value`` under "each sign is drawn evenly from the alphabet".

    The alphabet is the smallest that has all its signs; null if none has.
    """
    result = F.lit(None).cast("double")
    for alphabet in reversed(ALPHABETS.values()):
        only = "^[" + alphabet.replace("-", r"\-") + "]+$"
        result = F.when(value.rlike(only), _battery(value, alphabet)).otherwise(result)
    return result


def _length_class(length: Column) -> Column:
    return F.least(F.floor(2 * F.log2(length)), F.lit(LONGEST_CLASS)).cast("int")


def _limits(found: DataFrame, share: float) -> dict[int, float]:
    """Per length class, the p-value up to which a run is rejected as not random.

    The largest p with ``p <= share * rejected / runs``. Only counts per class
    and step of p leave the table: a few thousand rows for any input.
    """
    run = F.explode("_runs").alias("run")
    step = F.ceil(STEPS * F.log10(F.greatest(F.col("run.score"), F.lit(1e-12)))).cast("int")
    counts = (found.select(run).groupBy(_length_class(F.col("run.end") - F.col("run.start")).alias("size"), step.alias("step"))
              .count().collect())
    limits: dict[int, float] = {}
    for size in {r["size"] for r in counts}:
        own = sorted((r["step"], r["count"]) for r in counts if r["size"] == size)
        total, below = sum(n for _, n in own), 0
        for at, n in own:
            below += n
            if 10 ** (at / STEPS) <= share * below / total:
                limits[size] = 10 ** (at / STEPS)
    return limits


def find_secrets(docs: DataFrame, key: str = "doc_id", column: str = "text", share: float = 0.05) -> DataFrame:
    """One row per row of ``docs``: ``key`` and ``secrets``, the spans found in ``column``.

    Spans are ordered by start, then by kind: ``assign`` (the name and at
    least 8 characters of value), ``access``, ``hex``, ``random``. ``share`` is
    the share of truly random strings among those that the battery rejects. A
    null or empty text has no spans; repeated rows stay repeated. The spans are
    kept in the shared checkpoint folder, so that texts are read once.
    """
    text = F.coalesce(F.col(column), F.lit(""))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double,value:string>>")
    known = F.concat(
        F.when(text.rlike(r"(?i)passw|secret|token|api_?key"), found_spans(
            text, "assign", ASSIGN, valid=lambda m: F.length(F.regexp_extract(m, ASSIGN, 1)) >= 8)).otherwise(none),
        F.when(text.contains("AKIA"), found_spans(text, "access", ACCESS, valid=lambda m: F.length(m) >= 16)).otherwise(none),
        F.when(text.rlike(HEX), found_spans(text, "hex", HEX)).otherwise(none))
    runs = F.when(text.rlike(RUN), found_spans(
        text, "random", RUN, valid=lambda m: m.rlike("[0-9]") & m.rlike("[A-Za-z]") & ~m.rlike("^[0-9a-f]{32,}$"))).otherwise(none)
    tested = F.filter(F.transform(F.col("_raw"), lambda s: s.withField("score", randomness(s.value))),
                      lambda s: s.score.isNotNull())
    found = cut_lineage(docs.select(F.col(key), known.alias("_known"), runs.alias("_raw"))
                        .select(key, "_known", tested.alias("_runs")))
    limits = _limits(found, share)
    by_class = F.array(*(F.lit(limits.get(size, 0.0)) for size in range(LONGEST_CLASS + 1)))
    random = F.filter("_runs", lambda s: s.score > F.element_at(by_class, _length_class(s.end - s.start) + 1))
    kinds = F.array(*(F.lit(k) for k in (*KNOWN_KINDS, "random")))
    ordered = F.array_sort(F.concat("_known", random), lambda a, b: F.when(
        a.start != b.start, a.start - b.start).otherwise((F.array_position(kinds, a.kind) - F.array_position(kinds, b.kind)).cast("int")))
    return found.select(key, ordered.alias("secrets"))
