"""Predict a problem's standard question from the other words in its title."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom.functions.columns import index_of
from gradeloom.functions.text import (
    question_name,
    question_number,
    remove_question_names,
)
from gradeloom.models.cross_fitting import assign_fold, predict_out_of_fold
from gradeloom.policy import DEFAULT_POLICY, Policy
from gradeloom.workspace import materialize

_WORD_PATTERN = r"[\p{L}\p{N}]+"

# Words are hashed into this many features, so the model's size does not depend on the vocabulary.
_NUM_FEATURES = 1 << 14
_SMOOTHING = 0.1


def classify_titles(attempts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return each distinct title with its named ``question`` and a naive Bayes ``predicted`` one.

    Question names are removed from the text, since the titles that need a prediction contain none.
    """
    class_count = len(policy.questions)

    def fit_predict(train_df: DataFrame, holdout_df: DataFrame) -> DataFrame:
        # The model outputs probabilities only for labels seen in training, in ascending label order.
        train_labels = sorted(train_df.agg(F.collect_set("label")).first()[0])
        probability_by_label = {
            label: F.get("chances", index) for index, label in enumerate(train_labels)
        }
        probabilities = (
            probability_by_label.get(label, F.lit(0.0)) for label in range(class_count)
        )
        return (
            NaiveBayes(smoothing=_SMOOTHING)
            .fit(train_df)
            .transform(holdout_df)
            .withColumn("chances", vector_to_array("probability"))
            .withColumn("estimate", F.array(*probabilities))
        )

    title = F.col("problem_title")
    titles = materialize(
        attempts.where(title.isNotNull())
        .select(title)
        .distinct()
        .select(
            title,
            question_number(title, policy).alias("label"),
            assign_fold("problem_title").alias("fold"),
            remove_question_names(title, policy).alias("text"),
        )
    )
    tokenizer = RegexTokenizer(
        inputCol="text", outputCol="words", pattern=_WORD_PATTERN, gaps=False
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_NUM_FEATURES
    )
    dataset = hashing_tf.transform(tokenizer.transform(titles))
    confidence = F.array_max("estimate")
    return predict_out_of_fold(
        dataset, fit_predict, F.lit([1 / class_count] * class_count)
    ).select(
        title,
        question_name(F.col("label"), policy).alias("question"),
        "fold",
        question_name(index_of(confidence, F.col("estimate")), policy).alias(
            "predicted"
        ),
        confidence.alias("confidence"),
    )
