"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the corpus directory.
Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrepot.llm.corpus import read_table
from entrepot.llm.jaccard_join import JaccardJoin
from entrepot.llm.packing import pack
from entrepot.llm.pii import mask_pii
from entrepot.llm.quality import filter_quality
from entrepot.llm.queries import SEQUENCE_LENGTH, SOURCE_MIX, training_pieces
from entrepot.scaling.partitions import repartition_small_scan
from entrepot.storage.workspace import materialize_to_parquet


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule. Null and empty texts are dropped."""
    return filter_quality(repartition_small_scan(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group."""
    return JaccardJoin().deduplicate(repartition_small_scan(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in every document and recompute ``n_chars``. Null texts are preserved."""
    return mask_pii(repartition_small_scan(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights. A document appears up to three times, with the same id."""
    return SOURCE_MIX.apply(repartition_small_scan(docs))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all chunks and return them with their ids and positions. Duplicate rows are kept."""
    return pack(training_pieces(repartition_small_scan(docs)), SEQUENCE_LENGTH)


PIPELINE_STAGES = [
    ("quality_rules", drop_poor_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
