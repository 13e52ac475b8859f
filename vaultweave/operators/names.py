"""Known names that are closest to misspelt ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave.operators.mappings import registry_tables, resolve_source_ids
from vaultweave.operators.routes import expand_routes
from vaultweave.session import cut_lineage

#: Letters of a group in the index.
GROUP = 2
#: Groups that the first look takes; it only has to find some near name.
FIRST_LOOK = 3


def names_in_use(mapping: DataFrame) -> DataFrame:
    """``name`` of each source that a mapping version has or refers to, whatever its dates."""
    ref = F.trim("ref_to_stg")
    own = mapping.select(F.concat("schema_stg", F.lit("."), "table_name_stg").alias("name"))
    direct = mapping.where(ref.startswith("stg")).select(ref.alias("name"))
    routed = expand_routes(mapping.where(ref.startswith("["))).select(F.col("tbl_nm").alias("name"))
    return own.union(direct).union(routed).where("name IS NOT NULL").distinct()


def registered_names(registry: DataFrame) -> DataFrame:
    """``name`` of each registered table, written as mappings refer to it."""
    return registry_tables(registry).select(F.concat(F.lit("stg_"), "system", F.lit("."), "table").alias("name")).where("name IS NOT NULL").distinct()


def unknown_names(mapping: DataFrame, registry: DataFrame) -> DataFrame:
    return resolve_source_ids(names_in_use(mapping), registry).where("status = 'unknown'").select("name")


def _groups(name: str) -> Column:
    places = F.sequence(F.lit(1), F.greatest(F.length(name) - (GROUP - 1), F.lit(1)))
    return F.array_distinct(F.transform(places, lambda at: F.substring(F.col(name), at, F.lit(GROUP))))


def nearest_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """One row per ``name`` and nearest ``suggestion`` among ``known``, with their edit ``distance``; ties give a row each.

    An index of letter groups saves comparing every pair. Some name that shares
    a rare group is found first; its distance d bounds the search. One edit
    changes two groups at most, so of any 2 d + 1 groups of a name, one is left
    in every name within d: the rarest ones are looked up. Only a name with too
    few groups for its d is compared with all names of about its length.
    """
    known = cut_lineage(known.select(F.col("name").alias("suggestion")).where("suggestion IS NOT NULL").distinct())
    index = cut_lineage(known.select("suggestion", F.explode(_groups("suggestion")).alias("part")))
    often = index.groupBy("part").agg(F.count("*").alias("often"))
    wanted = names.where("name IS NOT NULL").select("name", F.explode(_groups("name")).alias("part")).distinct()
    ranked = wanted.join(often, "part", "left").groupBy("name").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("often", F.lit(0)).alias("often"), "part"))).alias("parts"))
    ranked = cut_lineage(ranked)
    distance = F.levenshtein("name", "suggestion")

    def looked_up(rows: DataFrame, parts: Column) -> DataFrame:
        return rows.select("*", F.explode(parts.part).alias("part")).join(index, "part").drop("part").distinct()

    first = F.slice(F.filter("parts", lambda p: p.often > 0), 1, FIRST_LOOK)
    bounds = looked_up(ranked.select("name", "parts"), first).groupBy("name").agg(F.min(distance).alias("bound"))
    longest = known.agg(F.coalesce(F.max(F.length("suggestion")), F.lit(0))).first()[0]
    bounded = cut_lineage(ranked.join(bounds, "name", "left").withColumn("bound", F.coalesce("bound", F.greatest(F.length("name"), F.lit(longest)))))
    enough = F.size("parts") > GROUP * F.col("bound")
    near = looked_up(bounded.where(enough), F.slice("parts", F.lit(1), GROUP * F.col("bound") + 1)).select("name", "suggestion")
    lengths = F.sequence(F.greatest(F.length("name") - F.col("bound"), F.lit(0)), F.least(F.length("name") + F.col("bound"), F.lit(longest)))
    # A name may be longer than any known one by more than the bound only if nothing is known.
    any_length = bounded.where(~enough & (F.length("name") - F.col("bound") <= longest)).select("name", F.explode(lengths).alias("length"))
    far = any_length.join(known.withColumn("length", F.length("suggestion")), "length").select("name", "suggestion")
    pairs = near.union(far).withColumn("distance", distance)
    best = pairs.groupBy("name").agg(F.min("distance").alias("distance"), F.collect_set(F.struct("distance", "suggestion")).alias("all"))
    nearest = F.filter("all", lambda s: s.distance == F.col("distance")).suggestion
    return best.select("name", F.explode(nearest).alias("suggestion"), "distance")
