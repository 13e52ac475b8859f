"""Links: pairs of surrogate keys that tie one object to another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.operators.clusters import ZERO_UUID

LINK_KEY = ["link", "gk_from", "gk_to"]


def found_links(rows: DataFrame, link: str, gk_from: str, gk_to: str, session: str = "ssn") -> DataFrame:
    """Distinct pairs of ``gk_from`` and ``gk_to`` with the first session that has them; a null or all-zero ``gk_to`` is no reference."""
    pairs = rows.where(F.col(gk_to).isNotNull() & (F.col(gk_to) != ZERO_UUID))
    return pairs.groupBy(F.lit(link).alias("link"), F.col(gk_from).alias("gk_from"), F.col(gk_to).alias("gk_to")).agg(F.min(session).alias("first_ssn"))


def mark_missing_ends(links: DataFrame, from_keys: DataFrame | None, to_keys: DataFrame | None) -> DataFrame:
    """``links`` with ``missing_end``: null if both ends are known, else ``from``, ``to`` or ``both``.

    ``from_keys`` and ``to_keys`` hold the known surrogates in ``gk``; None stands for an end without a hub, which counts as known.
    """
    for end, keys in (("from", from_keys), ("to", to_keys)):
        if keys is None:
            links = links.withColumn(f"has_{end}", F.lit(True))
        else:
            known = keys.select(F.col("gk").alias(f"gk_{end}")).distinct().withColumn(f"has_{end}", F.lit(True))
            links = links.join(known, f"gk_{end}", "left")
    lost_from, lost_to = F.col("has_from").isNull(), F.col("has_to").isNull()
    missing = F.when(lost_from & lost_to, "both").when(lost_from, "from").when(lost_to, "to")
    return links.select(*LINK_KEY, "first_ssn", missing.alias("missing_end"))
