"""Training corpus pipeline: filter, deduplicate, mix and tokenize raw documents."""

from pyspark.sql import DataFrame, SparkSession

from gradeloom.llm import stages

STAGES = [
    ("language_id", stages.drop_undetermined_languages),
    ("toxicity", stages.drop_toxic),
    ("near_dedup", stages.drop_near_duplicates),
    ("source_mix", stages.mix_sources),
    ("sentencepiece", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir`` and return the token ids."""
    return stages.run_stages(spark, sf_dir, STAGES)
