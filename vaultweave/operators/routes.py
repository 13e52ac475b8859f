"""Routes of polymorphic references.

A routed reference stores, instead of one source name, a JSON list of routes:
each names a source table, a discriminator column, the discriminator values
that select it (written as a bracketed list of quoted literals) and the hub.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave.operators.kv_json import records_or_error

ROUTE_SCHEMA = "array<struct<tbl_nm:string, fld_nm:string, val:string, ref_to_hub:string>>"


@dataclass(frozen=True)
class Route:
    route_no: int
    tbl_nm: str | None
    fld_nm: str | None
    vals: tuple[str, ...]
    ref_to_hub: str | None
    src_stm_id: int | None = None

    def with_source(self, src_stm_id: int) -> "Route":
        return replace(self, src_stm_id=src_stm_id)


def route_values(val: Column) -> Column:
    """``"['a','b']"`` -> ``['a', 'b']``: contents of the quoted literals in order."""
    return F.regexp_extract_all(val, F.lit(r"'([^']*)'"), 1)


def expand_routes(refs: DataFrame, ref_col: str = "ref_to_stg",
                  keys: tuple[str, ...] = ("src_stm_id", "table_name_stg", "column_name_stg")) -> DataFrame:
    """One row per route of each routed reference; ``route_no`` is 1-based.

    Identical references give their routes once; a list that does not parse is
    an error, as leaving it out would load too little. Fields absent from a route
    are null.
    """
    parsed = (refs.select(*keys, F.trim(F.col(ref_col)).alias("_ref")).distinct()
                  .select(*keys, records_or_error(F.when(F.col("_ref").startswith("["), F.col("_ref")), ROUTE_SCHEMA).alias("_routes")))
    return (parsed.select(*keys, F.posexplode("_routes").alias("_pos", "_r"))
                  .select(*keys, (F.col("_pos") + 1).cast("int").alias("route_no"),
                          F.col("_r.tbl_nm").alias("tbl_nm"), F.col("_r.fld_nm").alias("fld_nm"),
                          route_values(F.col("_r.val")).alias("vals"),
                          F.col("_r.ref_to_hub").alias("ref_to_hub")))


def routes_from_rows(rows) -> list[Route]:
    """Build :class:`Route` objects from collected ``expand_routes`` rows."""
    out = []
    for r in rows:
        d = r.asDict()
        out.append(Route(route_no=int(d["route_no"]), tbl_nm=d["tbl_nm"], fld_nm=d["fld_nm"],
                         vals=tuple(d["vals"] or ()), ref_to_hub=d["ref_to_hub"],
                         src_stm_id=d.get("src_stm_id")))
    return sorted(out, key=lambda r: r.route_no)


def _route_struct(route: Route) -> Column:
    return F.struct(F.lit(route.route_no).cast("int").alias("route_no"),
                    F.lit(route.tbl_nm).cast("string").alias("route_tbl_nm"),
                    F.lit(route.ref_to_hub).cast("string").alias("route_ref_to_hub"),
                    F.lit(route.src_stm_id).cast("bigint").alias("route_src_stm_id"))


def route_rows(df: DataFrame, routes: list[Route]) -> DataFrame:
    """Tag each row with every route whose values contain its discriminator.

    One scan: the matching routes form an array that is exploded once, so a
    row matching two routes yields two rows and an unmatched or null
    discriminator yields none. Matching is exact and case-sensitive.
    """
    if not routes:
        return df.where(F.lit(False)).select(
            "*", *[F.lit(None).cast(t).alias(n) for n, t in
                   (("route_no", "int"), ("route_tbl_nm", "string"),
                    ("route_ref_to_hub", "string"), ("route_src_stm_id", "bigint"))])
    for r in routes:
        if r.fld_nm is None or r.fld_nm not in df.columns:
            raise ValueError(f"route {r.route_no}: discriminator column {r.fld_nm!r} not in table")
    matches = F.array_compact(F.array(*[
        F.when(F.col(r.fld_nm).isin(list(r.vals)), _route_struct(r)) for r in routes]))
    return (df.withColumn("_route", F.explode(matches))
              .select(*df.columns, "_route.*"))
