"""Predefined queries over a directory containing the ``documents`` and ``pages`` tables.

Each query applies one operator with its default settings. Large outputs, such as token ids, are reported
as checksums so that runs are easy to compare. Vocabularies are loaded from ``TOKENIZER_DIR``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.bpe import ByteBpe, round_trip_documents
from tillcast.llm.corpus import DOCUMENTS, PAGES, sanitize_text
from tillcast.llm.html_text import extract_main_text
from tillcast.llm.language import fit_language_model, identify_languages
from tillcast.llm.packing import pack_documents
from tillcast.llm.quality import evaluate_quality
from tillcast.llm.sharding import assign_shards
from tillcast.llm.simhash import find_near_duplicate_groups
from tillcast.llm.token_counts import UnigramModel, count_tokens
from tillcast.llm.token_files import read_documents, write_token_files
from tillcast.llm.tokenizing import BYTE_BPE, PIECE_MODEL, WORD_BPE, get_tokenizer_path
from tillcast.sources.scratch import new_scratch_path

# Documents are assigned to folds by the CRC-32 of their id, and one fold is held out from training.
FOLDS = 4
HELD_OUT_FOLD = 2


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    pieces_df = pack_documents(
        DOCUMENTS.load(spark, data_dir), get_tokenizer_path(BYTE_BPE)
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into eight shards and return each document's shard and slot.

    ``law`` indicates that shards are balanced by row count. Changing the number of shards would
    reassign all rows, so ``grown_shard`` is always null.
    """
    text_bytes = sanitize_text().cast("binary")
    return assign_shards(DOCUMENTS.load(spark, data_dir)).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document using a unigram model with a 32,000-piece vocabulary."""
    model = UnigramModel.from_sentencepiece(get_tokenizer_path(PIECE_MODEL))
    return count_tokens(DOCUMENTS.load(spark, data_dir), model).select(
        "doc_id", "n_pretokens", "n_tokens", "log_prob"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to Arrow token files, then read them back and return one summary row per document."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        DOCUMENTS.load(spark, data_dir), output_dir, get_tokenizer_path(WORD_BPE)
    )
    return read_documents(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(PAGES.load(spark, data_dir)).select(
        "page_id", "url", "text", "n_chars"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` documents."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    docs_df = DOCUMENTS.load(spark, data_dir).withColumn(
        "held_out", fold.eqNullSafe(HELD_OUT_FOLD)
    )
    model = fit_language_model(docs_df.filter(~F.col("held_out")))
    return identify_languages(docs_df, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    return round_trip_documents(
        DOCUMENTS.load(spark, data_dir), ByteBpe(get_tokenizer_path(BYTE_BPE))
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate group at Hamming distance 2."""
    return find_near_duplicate_groups(DOCUMENTS.load(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality filter."""
    return evaluate_quality(DOCUMENTS.load(spark, data_dir))
