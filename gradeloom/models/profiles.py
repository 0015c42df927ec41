"""Cluster students by their relative performance on each question."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.functions.columns import index_of, literal_at
from gradeloom.policy import DEFAULT_POLICY, Policy
from gradeloom.workspace import materialize


def build_skill_profiles(
    question_scores: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each email's mean-centred average score per question; 0 where there is no score."""
    means = [F.avg(F.get("scores", n)) for n in range(len(policy.questions))]
    scored_question_count = sum(mean.isNotNull().cast("int") for mean in means)
    overall_mean = F.try_divide(sum(map(F.zeroifnull, means)), scored_question_count)
    profile = F.transform("means", lambda mean: F.zeroifnull(mean - F.col("level")))
    return (
        question_scores.groupBy("email")
        .agg(F.array(*means).alias("means"), overall_mean.alias("level"))
        .where(F.isnotnull("level"))
        .select("email", profile.alias("profile"))
    )


def cluster_profiles(profiles: DataFrame, max_clusters: int, seed: int) -> DataFrame:
    """Add each profile's k-means ``cluster`` and ``centre``, using at most ``max_clusters``."""
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumns({"cluster": F.lit(0), "centre": F.col("profile")})
    features = profiles.select(array_to_vector("profile").alias("features"))
    # Unlike the block solver, the row solver handles fewer distinct profiles than clusters.
    model = KMeans(k=max_clusters, seed=seed, solver="row").fit(features)
    centres = [centre.tolist() for centre in model.clusterCenters()]
    distances = F.col("distances")
    return (
        profiles.withColumn("distances", F.array(*map(_squared_distance, centres)))
        .withColumn("cluster", index_of(F.array_min(distances), distances))
        .select(
            "email",
            "profile",
            "cluster",
            literal_at(centres, F.col("cluster")).alias("centre"),
        )
    )


def _squared_distance(centre: list[float]) -> Column:
    return sum(F.pow(F.get("profile", n) - value, 2) for n, value in enumerate(centre))
