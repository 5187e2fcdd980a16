"""Language identification that combines document text with source metadata.

The posterior of a language is the product of three terms: the likelihood of the text, the likelihood of the declared
language, and a prior. The prior is the host's language distribution with hierarchical smoothing: host towards domain,
domain towards top-level domain (TLD), and TLD towards the whole corpus. The text likelihood dominates for long texts,
while short texts depend more on the metadata.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.language_model import UNDETERMINED, LanguageModel, language_code
from tallyhouse.llm.runtime import broadcast_if_small, bind_once
from tallyhouse.llm.urls import host_suffix, url_host
from tallyhouse.operators.skew import join_lookup
from tallyhouse.sources.scratch import materialize

MIN_CONFIDENCE = 0.8
# Smoothing pseudo-count: a level outweighs its parent once it has this many texts.
PRIOR_STRENGTH = 10
# A country-code TLD multiplies the prior odds of its associated language by this factor.
SUFFIX_ODDS = 10
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}

# Cap the reliability of declared languages: any one can be wrong, even if overall agreement with the texts is high.
_MAX_RELIABILITY = 0.98
_LEVELS = ("suffix", "domain", "host")


def identify_languages(
    documents: DataFrame,
    pages: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return ``doc_id``, ``language``, ``confidence`` and a ``keep`` flag for every row of ``documents``.

    The host and declared language come from the document's first matching row in ``pages`` (``doc_id``, ``url``,
    ``html``), falling back to the document's ``source`` and ``lang``. ``keep`` is true if the language is in ``wanted``
    (by default, all of the model's languages) and the confidence is at least ``min_confidence``.

    Text that is null, empty or has no letters is ``und`` with confidence 0. Text in an unknown language is also
    ``und``, with that class's posterior as its confidence. Other nulls contribute no evidence. Ties are broken
    alphabetically. Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    return _predict_languages(documents, pages, model, wanted, min_confidence).drop(
        "row_key"
    )


def filter_by_language(
    documents: DataFrame,
    pages: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the rows of ``documents`` that :func:`identify_languages` flags as ``keep``, unchanged."""
    rejected = (
        _predict_languages(documents, pages, model, wanted, min_confidence)
        .filter(~F.col("keep"))
        .select("row_key")
    )
    rejected = broadcast_if_small(materialize(rejected.distinct()))
    return documents.join(rejected, _row_key() == rejected["row_key"], "left_anti")


def markup_language(html: Column) -> Column:
    """Extract the language declared on the ``html`` element, or null if there is none."""
    return language_code(
        F.regexp_extract(
            html, r"""(?i)<html\s(?:[^<>]*?[\s:])?lang\s*=\s*["']?([\w-]+)""", 1
        )
    )


def with_posteriors(evidence: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Add the ``posterior`` of each class to rows with ``log_likelihoods``, a ``declared`` language and a ``host``.

    Priors are leave-one-out sums of the text-only class probabilities. The reliability of declared languages is
    estimated from their agreement with those probabilities.
    """
    zero_vector = F.array_repeat(F.lit(0.0), len(classes))
    host = F.nullif("host", F.lit(""))
    votes_df = materialize(
        evidence.withColumns(
            {
                "vote": F.coalesce(_softmax(F.col("log_likelihoods")), zero_vector),
                "declared_class": F.nullif(
                    F.array_position(F.lit(list(classes)), F.col("declared")), F.lit(0)
                )
                - 1,
                "host": host,
                "domain": host_suffix(host, 2),
                "suffix": host_suffix(host, 1),
            }
        )
    )
    vote_sums = F.array(
        *(F.sum(F.col("vote")[index]) for index in range(len(classes)))
    ).alias("votes")
    agreement = F.when(
        F.col("log_likelihoods").isNotNull(),
        F.get("vote", F.col("declared_class").cast("int")),
    )
    global_votes, agreement_sum, num_declared = votes_df.select(
        vote_sums, F.sum(agreement), F.count(agreement)
    ).first()
    reliability = min(((agreement_sum or 0) + 1) / (num_declared + 2), _MAX_RELIABILITY)

    exploded_df = votes_df.select(
        "vote", F.posexplode(F.array(*_LEVELS)).alias("level", "name")
    ).dropna()
    totals_df = materialize(exploded_df.groupBy("level", "name").agg(vote_sums))
    totals_df = broadcast_if_small(totals_df, F.octet_length("name") + 8 * len(classes))
    for level_index, level in enumerate(_LEVELS):
        level_df = (
            totals_df.filter(F.col("level") == level_index)
            .select("name", "votes")
            .toDF(level, f"{level}_votes")
        )
        votes_df = votes_df.join(level_df, level, "left")

    def declared_likelihood(index: Column) -> Column:
        error_prob = (1 - reliability) / max(len(classes) - 1, 1)
        return F.when(F.col("declared_class") == index, reliability).otherwise(
            error_prob
        )

    unnormalized = F.transform(
        _prior(classes, global_votes),
        lambda prior, index: prior * F.col("vote")[index] * declared_likelihood(index),
    )
    return votes_df.select(
        *evidence.columns, _normalize_weights(unnormalized).alias("posterior")
    )


def _predict_languages(
    documents: DataFrame,
    pages: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None,
    min_confidence: float,
) -> DataFrame:
    page = F.struct("url", markup_language(F.col("html")).alias("declared"))
    first_pages = (
        pages.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(page).alias("page"))
    )
    scored = model.scored(
        documents, "doc_id", "lang", "source", _row_key().alias("row_key")
    )
    evidence = join_lookup(scored, first_pages, ["doc_id"], "left").select(
        "doc_id",
        "row_key",
        "log_likelihoods",
        F.coalesce("page.declared", language_code(F.col("lang"))).alias("declared"),
        F.coalesce(F.nullif(url_host(F.col("page.url")), F.lit("")), "source").alias(
            "host"
        ),
    )
    best_index = F.array_position("posterior", F.array_max("posterior")).cast("int") - 1
    language = F.coalesce(
        F.get(F.lit(list(model.classes)), best_index), F.lit(UNDETERMINED)
    )
    confidence = F.zeroifnull(F.array_max("posterior"))
    is_wanted = F.col("language").isin(*(model.languages if wanted is None else wanted))
    return (
        with_posteriors(evidence, model.classes)
        .select(
            "doc_id",
            "row_key",
            language.alias("language"),
            confidence.alias("confidence"),
        )
        .withColumn("keep", is_wanted & (F.col("confidence") >= min_confidence))
    )


def _prior(classes: Sequence[str], global_votes: Sequence[float | None]) -> Column:
    def suffix_odds(language: str) -> Column:
        suffixes = [
            suffix
            for suffix, suffix_language in SUFFIX_LANGUAGES.items()
            if suffix_language == language
        ]
        return F.when(F.col("suffix").isin(suffixes), SUFFIX_ODDS).otherwise(1)

    def smooth_prior(
        parent_prior: Column, level: str, differs_from_parent: Column
    ) -> Column:
        def compute_weight(parent_prob: Column, index: Column) -> Column:
            other_votes = F.when(
                differs_from_parent,
                F.col(f"{level}_votes")[index] - F.col("vote")[index],
            )
            return PRIOR_STRENGTH * parent_prob + F.greatest(other_votes, F.lit(0.0))

        return _normalize_weights(F.transform(parent_prior, compute_weight))

    prior = _normalize_weights(
        F.array(
            *(
                ((n or 0.0) + 1) * suffix_odds(lang)
                for lang, n in zip(classes, global_votes)
            )
        )
    )
    # A hostname with too few labels has the same value at several levels, so count it only at the first.
    for parent, level in zip((None, *_LEVELS), _LEVELS):
        prior = smooth_prior(
            prior, level, F.col(level) != F.col(parent) if parent else F.lit(True)
        )
    return prior


def _softmax(logits: Column) -> Column:
    return _normalize_weights(
        bind_once(
            F.array_max(logits),
            lambda max_logit: F.transform(logits, lambda x: F.exp(x - max_logit)),
        )
    )


def _normalize_weights(weights: Column) -> Column:
    def normalize(values: Column) -> Column:
        return F.aggregate(
            values,
            F.lit(0.0),
            lambda acc, x: acc + x,
            lambda total: F.transform(values, lambda x: F.try_divide(x, total)),
        )

    return bind_once(weights, normalize)


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text", "lang", "source")
