"""Out-of-fold prediction: each row is scored by a model trained only on other folds' labels."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.workspace import run_concurrently

NUM_FOLDS = 3


def assign_fold(key: str) -> Column:
    """Assign a fold by hashing ``key``, so equal keys share a fold that is stable as data grows."""
    return F.pmod(F.xxhash64(key), NUM_FOLDS).cast("int")


def predict_out_of_fold(
    df: DataFrame,
    fit_predict: Callable[[DataFrame, DataFrame], DataFrame],
    fallback: Column,
) -> DataFrame:
    """Add an out-of-fold ``estimate`` to ``df``, which has a ``fold`` and a nullable ``label``.

    ``fit_predict(train, held_out)`` fits a model and returns ``held_out`` with its ``estimate``.
    ``fallback`` is used when the other folds have no labelled rows. Folds are fitted concurrently.
    """

    def predict(fold: int) -> DataFrame:
        train = df.where((F.col("fold") != fold) & F.isnotnull("label"))
        held_out = df.where(F.col("fold") == fold)
        if train.isEmpty():
            return held_out.withColumn("estimate", fallback)
        return fit_predict(train, held_out).select(*df.columns, "estimate")

    predictions = run_concurrently(
        df.sparkSession, *(partial(predict, fold) for fold in range(NUM_FOLDS))
    )
    return reduce(DataFrame.union, predictions)
