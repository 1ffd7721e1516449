"""Quality filtering: two fixed rules, then robust outlier detection per language and source.

Fixed thresholds for symbols, capitals or word length don't generalize across languages and sites.
Instead, an outlier-resistant model of the feature distribution is fitted to each cohort, and
documents far from their cohort's centre are rejected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.llm.documents import KEY, key_columns, exclude_documents
from touchledger.llm.robust_covariance import RobustCovariance, chi_square_quantile
from touchledger.llm.text_statistics import STATISTICS, with_statistics
from touchledger.operators.frames import broadcast_if_small
from touchledger.operators.skew import lookup_join
from touchledger.sources.storage import ScratchDirectory

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Feature name -> (SQL expression, minimum standard deviation). The minimum applies even when the
# feature is constant in a cohort. Ratios are square-rooted to stabilize the variance of counts.
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.10),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.04),
    "punctuation": ("sqrt(n_punctuation / word_chars)", 0.05),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.06),
    "repeated_lines": ("sqrt(n_dup_lines / n_lines)", 0.20),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.15),
}

# Word count at which sampling variance equals the variance between long documents.
_NOISY_WORDS = 25
_COHORT_LEVELS = (("lang", "source"), ("lang",), ())


def _origin_columns(docs: DataFrame) -> list[Column]:
    """Return ``lang`` and ``source`` as string columns, using null for a missing column."""
    column_names = {name.lower() for name in docs.columns}
    return [
        (F.col(name) if name in column_names else F.lit(None))
        .cast("string")
        .alias(name)
        for name in _COHORT_LEVELS[0]
    ]


def _cohort_names() -> Column:
    """Return an array of a document's cohort keys, most specific first."""
    json_options = {"ignoreNullFields": "false"}
    return F.array(
        *(F.to_json(F.struct(*level), json_options) for level in _COHORT_LEVELS)
    )


def _assign_cohorts(
    doc_features: DataFrame, min_cohort_size: int, scratch: ScratchDirectory
) -> tuple[DataFrame, DataFrame]:
    """Return the ``origin`` to ``cohort`` mapping and the training points for those cohorts.

    Feature vectors are deduplicated so that duplicate documents can't dominate the fit.
    """
    distinct = (
        doc_features.where(~F.col("base_failed"))
        .select("cohorts", *FEATURES)
        .distinct()
    )
    points = scratch.store(
        distinct.select(
            F.col("cohorts")[0].alias("origin"),
            F.posexplode("cohorts").alias("width", "cohort"),
            *FEATURES,
        )
    )
    origin_counts = scratch.store(points.groupBy("origin", "width", "cohort").count())
    sizes = origin_counts.groupBy("cohort").agg(F.sum("count").alias("size"))
    eligible = lookup_join(
        origin_counts, sizes.where(F.col("size") >= min_cohort_size), "cohort"
    )
    assignments = eligible.groupBy("origin").agg(
        F.min_by("cohort", "width").alias("cohort")
    )
    assignments = scratch.store(assignments)
    used_cohorts = broadcast_if_small(
        scratch.store(assignments.select("cohort").distinct())
    )
    return assignments, lookup_join(
        points.select("cohort", *FEATURES), used_cohorts, "cohort"
    )


def _assess(
    docs: DataFrame, alpha: float, support: float, min_cohort_size: int
) -> DataFrame:
    stats = with_statistics(
        docs.select("doc_id", *key_columns(), *_origin_columns(docs), "text")
    )
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    features = (
        F.when(~failed, F.expr(sql)).alias(name) for name, (sql, _) in FEATURES.items()
    )
    out_cols = ["doc_id", *KEY, *STATISTICS]
    estimator = RobustCovariance(
        {name: min_std for name, (_, min_std) in FEATURES.items()}, support
    )

    with ScratchDirectory(docs.sparkSession, "quality") as scratch:
        doc_features = scratch.store(
            stats.select(
                *out_cols,
                failed.alias("base_failed"),
                _cohort_names().alias("cohorts"),
                *features,
            )
        )
        assignments, points = _assign_cohorts(doc_features, min_cohort_size, scratch)
        models = estimator.fit(scratch.store(points), scratch)
        models = broadcast_if_small(
            scratch.store(lookup_join(assignments, models, "cohort"))
        )
        with_origin = doc_features.withColumn("origin", F.col("cohorts")[0])
        joined = lookup_join(with_origin, models, "origin", "left")

        sq_distance = estimator.squared_distance() * n_words / (n_words + _NOISY_WORDS)
        is_outlier = F.zeroifnull(sq_distance) > chi_square_quantile(
            1 - alpha, len(FEATURES)
        )
        is_kept = (~F.col("base_failed") & ~is_outlier).alias("kept")
        distance = F.round(F.sqrt(sq_distance), 4).alias("distance")
        return scratch.keep(
            joined.select(*out_cols, "base_failed", is_kept, distance, "cohort")
        )


def assess_quality(
    docs: DataFrame,
    alpha: float = 1e-4,
    support: float = 0.6,
    min_cohort_size: int = 50,
) -> DataFrame:
    """Return ``doc_id``, statistics, ``base_failed``, ``kept``, ``distance`` and ``cohort`` per row.

    A document fails the base rules if it has fewer than 10 words (including null and empty texts)
    or over 20% of its words are in repeated five-word windows. Other documents are kept unless
    their Mahalanobis distance exceeds the threshold for ``alpha``, the false positive rate in a
    normally distributed cohort. Length itself is not an outlier feature, and short texts are
    allowed more variance.

    Cohorts are keyed by ``lang`` and ``source``. Null is a valid key value, and a missing column is
    treated as null. A cohort with fewer than ``min_cohort_size`` distinct feature vectors falls
    back to the language, then to the corpus; if that is also too small, only the base rules apply
    and the distance is null. Duplicate rows get the same result, ``doc_id`` may be null, and other
    columns are not returned.
    """
    return _assess(docs, alpha, support, min_cohort_size).drop(*KEY)


def drop_low_quality(
    docs: DataFrame,
    alpha: float = 1e-4,
    support: float = 0.6,
    min_cohort_size: int = 50,
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all their columns."""
    assessments = _assess(docs, alpha, support, min_cohort_size)
    return exclude_documents(docs, assessments.where(~F.col("kept")))
