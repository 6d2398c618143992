"""Quality filtering: two fixed rules, then robust outlier detection per language and source.

Text statistics vary by source (forums vs. code sites) and language (German vs. Spanish), so there are no
fixed thresholds on symbols or word length. Each document is converted to a feature vector and rejected
if it is an outlier for its language and source. Everything runs inside the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.arrays import bind, make_struct
from tillcast.llm.corpus import apply_filter_results, row_key, sanitize_text
from tillcast.llm.robust import McdEstimator, chi_square_quantile
from tillcast.operators.movement import join_skewed_lookup
from tillcast.sources.scratch import checkpoint, materialize_to_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]+"
UPPERCASE_PATTERN = r"\p{Lu}+"
NON_LETTER_PATTERN = r"[^\p{L}\p{M}\x20\x09-\x0D]+"
NGRAM_SIZE = 3

BASE_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
QUALITY_INPUT_COLUMNS = ["text", "lang", "source"]

# Ratio features as (numerator, denominator, minimum standard deviation on the arcsine square root scale).
# The minimum keeps small differences from being flagged as outliers, even in a very uniform source.
RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.035),
    ("n_capitals", "word_chars", 0.04),
    ("n_not_letters", "word_chars", 0.06),
    ("n_dup_lines", "n_lines", 0.2),
    ("n_repeat_words", "n_words", 0.2),
)
# Minimum standard deviation of the first feature, the log of the mean word length.
WORD_LENGTH_MIN_STD = 0.06


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings.

    A document fails outright if it has fewer than ``min_words`` words, or more than ``max_repeat_percent``
    of them are in repeated n-grams. ``support`` is the assumed fraction of inliers in a group, and
    ``false_alarm_rate`` is the expected rejection rate for a normally distributed group. A source with
    fewer than ``min_group`` distinct vectors in a language falls back to the language-level estimate, and
    a language below that threshold falls back to the corpus-level estimate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.6
    false_alarm_rate: float = 1e-6
    min_group: int = 30


def text_statistics(text: Column) -> Column:
    """Compute a struct of counts over an entire non-null text. Words are delimited by ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_lines`` non-blank lines, ``n_dup_lines`` duplicates of
    an earlier line, and ``n_repeat_words`` words in any trigram that occurs more than once.
    """

    def split_text(full_text: Column) -> Column:
        lines = F.filter(
            F.split(full_text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        return make_struct(
            whole=full_text,
            words=F.regexp_extract_all(full_text, F.lit(WORD_PATTERN), 0),
            lines=lines,
        )

    def compute_counts(parts: Column) -> Column:
        full_text = parts["whole"]
        words = parts["words"]
        lines = parts["lines"]

        def count_matching_chars(pattern: str) -> Column:
            return F.length(
                F.concat_ws("", F.regexp_extract_all(full_text, F.lit(pattern), 0))
            )

        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_matching_chars(SYMBOL_PATTERN),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": count_matching_chars(UPPERCASE_PATTERN),
            "n_not_letters": count_matching_chars(NON_LETTER_PATTERN),
        }
        return make_struct(
            **{name: count.cast("long") for name, count in counts.items()}
        )

    return bind(bind(text, split_text), compute_counts)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated n-grams. Sorting makes duplicates adjacent, so this runs in O(n log n)."""

    def build_ngram(start: Column) -> Column:
        return make_struct(
            words=F.concat_ws(" ", *(words[start + i] for i in range(NGRAM_SIZE))),
            start=start,
        )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["words"] == F.get(sorted_ngrams, i - 1)["words"]) | (
                ngram["words"] == F.get(sorted_ngrams, i + 1)["words"]
            )

        starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        positions = F.flatten(
            F.transform(
                starts, lambda start: F.array(*(start + i for i in range(NGRAM_SIZE)))
            )
        )
        return F.size(F.array_distinct(positions))

    ngrams = F.transform(F.sequence(F.lit(0), F.size(words) - NGRAM_SIZE), build_ngram)
    return F.when(
        F.size(words) > NGRAM_SIZE, bind(F.sort_array(ngrams), count_covered_words)
    ).otherwise(0)


def quality_feature_vector() -> Column:
    """Transform the `text_statistics` of a text with at least one word into approximately normal features."""
    ratios = (
        F.asin(F.sqrt(F.try_divide(numerator, denominator)))
        for numerator, denominator, _ in RATIO_FEATURES
    )
    return F.array(F.log(F.try_divide("word_chars", "n_words")), *ratios)


def evaluate_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per document with ``doc_id``, `BASE_COLUMNS`, ``base_failed``, ``kept`` and ``distance``.

    ``distance`` is the Mahalanobis distance from the MCD estimate for the document's ``lang`` and
    ``source``, with null treated as its own label. It is null if a fixed rule failed, as for null or
    empty text. Vectors are deduplicated before fitting so that duplicates cannot bias the estimate, but
    each duplicate still gets an output row. Texts are never truncated, other columns are dropped, and
    empty input produces no rows.
    """
    return _compute_quality_results(docs_df, rules).select(
        "key.doc_id", *BASE_COLUMNS, "base_failed", "kept", "distance"
    )


def filter_by_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with their columns unchanged."""
    return apply_filter_results(
        docs_df, QUALITY_INPUT_COLUMNS, _compute_quality_results(docs_df, rules)
    )


def _compute_quality_results(docs_df: DataFrame, rules: QualityRules) -> DataFrame:
    group_keys = [
        _group_key("lang", "source").alias("cell"),
        _group_key("lang").alias("language"),
    ]
    stats_df = docs_df.select(
        row_key(*QUALITY_INPUT_COLUMNS),
        *group_keys,
        F.inline(F.array(text_statistics(sanitize_text())))
    )
    n_words = F.col("n_words")
    base_failed = (n_words < max(rules.min_words, 1)) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    stats_df = materialize_to_parquet(stats_df, "statistics").withColumns(
        {"base_failed": base_failed, "x": quality_feature_vector()}
    )

    mcd = McdEstimator(
        [WORD_LENGTH_MIN_STD, *(min_std for _, _, min_std in RATIO_FEATURES)],
        rules.support,
    )
    estimates_df, cell_count = _fit_group_estimates(stats_df, mcd, rules.min_group)
    base_passed = ~F.col("base_failed")
    max_distance = chi_square_quantile(1 - rules.false_alarm_rate, mcd.width) ** 0.5
    return (
        join_skewed_lookup(stats_df, estimates_df, ["cell"], "documents", cell_count)
        .withColumn("distance", F.when(base_passed, F.sqrt(mcd.squared_distance)))
        .withColumn("kept", base_passed & (F.col("distance") <= max_distance))
    )


def _group_key(*label_cols: str) -> Column:
    """Hash the given label columns into a compact, non-null grouping key."""
    return F.xxhash64(
        F.lit(len(label_cols)), *(F.xxhash64(name) for name in label_cols)
    )


def _fit_group_estimates(
    stats_df: DataFrame, mcd: McdEstimator, min_group_size: int
) -> tuple[DataFrame, int]:
    """Return the ``documents`` count and MCD estimate per (language, source) ``cell``, and the number of cells.

    Each cell uses the most specific group (cell, language or corpus) that has enough distinct vectors.
    """
    vector = F.when(~F.col("base_failed"), F.col("x")).alias("x")
    vectors_df = checkpoint(stats_df.groupBy("cell", "language", vector).count())
    count_aggs = [F.count("x").alias("in_cell"), F.sum("count").alias("documents")]
    cells_df = checkpoint(vectors_df.groupBy("cell", "language").agg(*count_aggs))
    cell_count, vector_count = cells_df.agg(
        F.count("*"), F.coalesce(F.sum("in_cell"), F.lit(0))
    ).first()

    languages_df = cells_df.groupBy("language").agg(
        F.sum("in_cell").alias("in_language"), F.count("*").alias("cells")
    )
    selected_group = (
        F.when(
            F.col("in_cell") >= min_group_size,
            make_struct(group=F.col("cell"), members=F.col("in_cell")),
        )
        .when(
            F.col("in_language") >= min_group_size,
            make_struct(group=F.col("language"), members=F.col("in_language")),
        )
        .otherwise(
            make_struct(group=_group_key(), members=F.lit(vector_count).cast("long"))
        )
    )
    cells_df = join_skewed_lookup(
        cells_df, languages_df, ["language"], "cells", cell_count
    )
    cells_df = checkpoint(
        cells_df.select("cell", "documents", F.inline(F.array(selected_group)))
    )
    groups_df = cells_df.groupBy("group", "members").agg(F.count("*").alias("cells"))

    points_df = vectors_df.dropna(subset="x").select(
        "x", F.explode(F.array("cell", "language", _group_key())).alias("group")
    )
    points_df = join_skewed_lookup(
        points_df, groups_df, ["group"], "members", cell_count
    ).dropna(subset="members")
    estimates_df = mcd.fit(checkpoint(points_df.select("group", "x"))).join(
        groups_df.drop("members"), "group"
    )
    cell_estimates_df = join_skewed_lookup(
        cells_df, estimates_df, ["group"], "cells", cell_count
    )
    return (
        checkpoint(
            cell_estimates_df.select("cell", "documents", "center", "precision")
        ),
        cell_count,
    )
