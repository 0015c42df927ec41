"""Estimation of per-person and per-item effects, as in a Rasch model or a two-way layout.

There is one coefficient per person and per item, too many for a library that holds them all on one
machine. Each iteration (*sweep*) updates the person effects with the item effects fixed, then
updates the item effects. Person effects and observations always stay distributed. Item effects are
broadcast for up to ``MAX_BROADCAST_ITEMS`` items, and joined as a table above that.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom.models.effects.broadcast import fit_by_broadcast
from gradeloom.models.effects.families import Family
from gradeloom.models.effects.joined import fit_by_joins
from gradeloom.workspace import materialize

# The driver collects 24 bytes per item per sweep: at this limit, 50 MB over a typical 20 sweeps.
MAX_BROADCAST_ITEMS = 100_000


def fit_item_effects(observations: DataFrame, family: Family) -> DataFrame:
    """Minimize the negative log-likelihood plus an L2 penalty of half the sum of squared effects.

    ``observations`` has one row per non-null (``person``, ``item``) pair, with the number of
    ``trials`` and their summed ``outcome``. It is scanned more than once. Returns one row per item
    with the totals of both columns and its ``effect``.
    """
    items = materialize(
        observations.groupBy("item")
        .agg(
            F.count("*").alias("people"),
            F.sum("trials").alias("trials"),
            F.sum("outcome").alias("outcome"),
        )
        .sort("item")
        .withColumn("item_id", F.monotonically_increasing_id())
    )
    item_count, link_count = items.agg(F.count("*"), F.sum("people")).first()
    if not item_count:
        return items.withColumn("effect", F.lit(0.0))
    can_broadcast = item_count <= MAX_BROADCAST_ITEMS
    if not can_broadcast:
        # Force a sort-merge join: sorted items compress so well that Spark would otherwise
        # broadcast millions of them.
        items = items.hint("merge")
    links = observations.join(items.select("item", "item_id"), "item").select(
        "person", "item_id", "trials", "outcome"
    )
    if can_broadcast:
        effects = fit_by_broadcast(links, items.select("item_id"), link_count, family)
    else:
        effects = fit_by_joins(links, link_count, family)
    return items.join(effects, "item_id")
