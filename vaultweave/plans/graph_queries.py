"""Role membership graph queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.operators.cycles import cycle_groups
from vaultweave.operators.graph import owned_objects, reachable, transitive_closure
from vaultweave.sources.tables import read_table

SEED_ROLES = (5, 15000001)
OWNER_SEED = 5


def reachable_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roles reachable from the seed roles, with the least hop count."""
    found = reachable(read_table(spark, base_dir, "role_members"), SEED_ROLES)
    return found.select(F.col("node").alias("role_id"), F.col("hops").cast("int"))


def owned_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogued tables owned by role 5 or by a role it inherits."""
    roles = reachable(read_table(spark, base_dir, "role_members"), [OWNER_SEED])
    tables = read_table(spark, base_dir, "catalog_columns").select("table_schema", "table_name", "table_owner").distinct()
    return owned_objects(tables, roles, "table_owner")


def effective_roles_all_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every member, each role it inherits directly or indirectly."""
    closure = transitive_closure(read_table(spark, base_dir, "role_members"))
    return closure.select(F.col("start").alias("member"), F.col("node").alias("role_id"), F.col("hops").cast("int"))


def role_cycle_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roles that inherit one another in a cycle, by group."""
    found = cycle_groups(read_table(spark, base_dir, "role_members"))
    return found.select(F.col("node").alias("role_id"), "group_id", F.col("n_nodes").alias("n_roles"))


def _bounded_walk(seed_sql: str) -> str:
    return (
        "WITH RECURSIVE e AS (SELECT DISTINCT member, roleid FROM role_members), "
        "lim AS (SELECT count(*) + 1 AS n FROM (SELECT member FROM e UNION SELECT roleid FROM e)), "
        f"w(node, hops) AS ({seed_sql} UNION SELECT e.roleid, w.hops + 1 FROM w JOIN e ON e.member = w.node "
        "WHERE w.hops < (SELECT n FROM lim)) ")


REACHABLE_ROLES_SQL = (_bounded_walk("SELECT CAST(s AS BIGINT), 0 FROM (VALUES (5), (15000001)) v(s)")
                       + "SELECT node AS role_id, CAST(min(hops) AS INTEGER) AS hops FROM w GROUP BY node")
OWNED_TABLES_SQL = (_bounded_walk("SELECT CAST(5 AS BIGINT), 0")
                    + "SELECT DISTINCT table_schema, table_name, table_owner FROM catalog_columns "
                      "WHERE table_owner IN (SELECT node FROM w)")
ROLE_CLOSURE_SQL = (
    "WITH RECURSIVE e AS (SELECT DISTINCT member, roleid FROM role_members), "
    "lim AS (SELECT count(*) + 1 AS n FROM (SELECT member FROM e UNION SELECT roleid FROM e)), "
    "w(member, node, hops) AS (SELECT member, roleid, 1 FROM e UNION "
    "SELECT w.member, e.roleid, w.hops + 1 FROM w JOIN e ON e.member = w.node WHERE w.hops < (SELECT n FROM lim)) "
    "SELECT member, node AS role_id, CAST(min(hops) AS INTEGER) AS hops FROM w GROUP BY member, node")
ROLE_CYCLES_SQL = (
    f"WITH c AS ({ROLE_CLOSURE_SQL}), g AS (SELECT a.member AS role_id, min(b.role_id) AS group_id FROM c a JOIN c b ON b.member = a.member "
    "JOIN c r ON r.member = b.role_id AND r.role_id = a.member WHERE a.role_id = a.member GROUP BY a.member) "
    "SELECT role_id, group_id, count(*) OVER (PARTITION BY group_id) AS n_roles FROM g")
