"""Turn raw documents into training sequences: quality filtering, language filtering, deduplication, packing.

Each stage takes a Spark session, the output of the previous stage, and the input data directory. Its
output is materialized as Parquet in the shared directory before the next stage starts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.corpus import DOCUMENTS
from tillcast.llm.language import fit_language_model, filter_by_language_confidence
from tillcast.llm.packing import pack_documents
from tillcast.llm.quality import filter_by_quality
from tillcast.llm.simhash import drop_near_duplicates
from tillcast.llm.tokenizing import BYTE_BPE, get_tokenizer_path
from tillcast.sources.scratch import materialize_to_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers per language and source. Duplicates get the same result."""
    return filter_by_quality(docs)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that have no letters or do not confidently match one of the corpus's labelled languages.

    Documents with a null label are classified like any other. If no document has a label, there is no
    training data, so all documents are kept.
    """
    model = fit_language_model(docs)
    return filter_by_language_confidence(docs, model) if model.dictionaries else docs


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest non-null id in each group."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids, checksum and position. Null text yields only EOS."""
    return pack_documents(docs, get_tokenizer_path(BYTE_BPE)).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. The result is empty if the input is empty or fully filtered out."""
    docs = DOCUMENTS.load(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
