"""Identity resolution for roster rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom.operators.graphs import connected_components
from gradeloom.operators.joins import join_aggregated
from gradeloom.workspace import materialize

# Maps each roster identifier column to the name of its distinct-count column.
IDENTIFIERS = {"user_id": "logins", "email": "emails", "student_num": "student_nums"}

_ROSTER_ROW_KEY = ["course_id", "row_no"]


def cluster_roster(roster: DataFrame) -> DataFrame:
    """Return each roster row with its cluster's first row, size and distinct identifier counts.

    Rows are linked by a matching login, email or student number. The *owner* of an identifier is
    the first row that contains it. For most people all identifiers have the same owner, so only
    aliases and conflicting identifiers produce graph edges.
    """
    nodes = _with_identifier_owners(roster).withColumn(
        "node", F.coalesce(F.array_min("owners"), "row")
    )
    parents = connected_components(
        nodes.select(F.col("node").alias("parent"), F.explode("owners").alias("owner"))
        .withColumnRenamed("owner", "node")
        .where(F.col("node") > F.col("parent"))
        .distinct()
    )
    members = nodes.join(parents, "node", "left").withColumn(
        "root", F.coalesce("parent", "node")
    )
    measures = {f"root_{column}": F.min_by(column, "row") for column in _ROSTER_ROW_KEY}
    measures["cluster_rows"] = F.count("*")
    for index, name in enumerate(IDENTIFIERS.values()):
        measures[name] = F.count_if(F.get("owners", index) == F.col("row"))
    clusters = members.groupBy("root").agg(
        *(expr.alias(name) for name, expr in measures.items())
    )
    return join_aggregated(members, clusters, ["root"]).select(
        *_ROSTER_ROW_KEY, *measures
    )


def _with_identifier_owners(roster: DataFrame) -> DataFrame:
    """Return each roster key with a ``row`` id in key order and its identifiers' ``owners``."""
    values = F.array(*(F.col(column).cast("string") for column in IDENTIFIERS))
    numbered = materialize(
        roster.select(*_ROSTER_ROW_KEY, values.alias("values"))
        .orderBy(_ROSTER_ROW_KEY)
        .withColumn("row", F.monotonically_increasing_id())
    )
    exploded_values = F.posexplode("values").alias("kind", "value")
    identifiers = numbered.select(*_ROSTER_ROW_KEY, "row", exploded_values).dropna()
    owners = identifiers.groupBy("kind", "value").agg(F.min("row").alias("owner"))
    owners_by_kind = (
        F.max(F.when(F.col("kind") == n, F.col("owner")))
        for n in range(len(IDENTIFIERS))
    )
    without_identifiers = numbered.where(F.isnull(F.array_max("values"))).drop("values")
    return materialize(
        join_aggregated(identifiers, owners, ["kind", "value"])
        .groupBy(*_ROSTER_ROW_KEY, "row")
        .agg(F.array(*owners_by_kind).alias("owners"))
        .unionByName(without_identifiers, allowMissingColumns=True)
    )
