"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return a subset of the rows of ``docs``, with every column unchanged. Null text is
treated as empty, null ids are allowed, and empty input produces empty output. Every stage reads the
full text regardless of length; only packing splits it. When a stage deduplicates rows with the same
id and text, it keeps the row whose remaining columns sort first when serialized as JSON.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm import jobs
from fleetgauge.llm.exact_dedup import drop_exact_duplicates
from fleetgauge.llm.jaccard_join import drop_near_duplicates
from fleetgauge.llm.mixing import apply_mixture
from fleetgauge.llm.storage import materialize
from fleetgauge.plans.shaping import repartition_small_input


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that the rule ensemble scores below the quality threshold.

    Duplicate rows are kept or dropped together. If there are no labels, all rows are kept.
    """
    model = jobs.train_quality_model(docs, jobs.read(spark, sf_dir, "labels"))
    return repartition_small_input(docs).filter(
        model.score(F.col("text")) >= jobs.MIN_QUALITY
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold 0.8 on 5-word shingles), keeping the smallest id per cluster."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample languages that exceed their target weight, and drop languages with no weight.

    Nothing is upsampled, since duplicates were just removed, so an underrepresented language stays
    below its weight without reducing the others. Duplicate rows are sampled at their language's rate.
    """
    return apply_mixture(docs, jobs.fit_language_mixture(docs, max_rate=1.0))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document, including duplicates, and pack the token id chunks into sequences of 4,096."""
    return jobs.build_packed_pieces(docs)


STAGES = [
    ("quality_classifier", keep_good),
    ("exact_dedup", keep_one_copy),
    ("jaccard_join", keep_one_near_copy),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = jobs.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
