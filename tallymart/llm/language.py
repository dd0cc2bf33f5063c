"""Bayesian language identification that combines text likelihoods with source metadata.

    P(language | evidence)  ~  P(text | language) P(declared | language) P(TLD | language) P(language | host)

The text likelihood dominates for long texts; metadata disambiguates short and mixed-language ones. The host prior is
estimated from the host's other documents with hierarchical smoothing: host towards domain, and domain towards corpus.
The grouped sums use map-side partial aggregation, so skewed hosts add no extra cost. Texts are not shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.documents import (
    map_texts,
    text_digest,
    sanitize_text,
    anti_join_docs,
)
from tallymart.llm.language_text import UNDETERMINED, TrigramModel, parse_language_code
from tallymart.llm.ragged import Ragged
from tallymart.llm.web import (
    extract_declared_language,
    extract_registered_domain,
    extract_tld,
    extract_page_text,
    extract_host,
)
from tallymart.operators.joins import lookup_all
from tallymart.runtime import materialize

# Country-specific top-level domains (TLDs), keyed by the predominant language of their sites.
TLDS_BY_LANGUAGE = {
    "ar": "ae eg jo sa",
    "cs": "cz",
    "da": "dk",
    "de": "at de",
    "el": "gr",
    "en": "au edu gov ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fi": "fi",
    "fr": "fr",
    "he": "il",
    "hu": "hu",
    "id": "id",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "no": "no",
    "pl": "pl",
    "pt": "br pt",
    "ro": "ro",
    "ru": "ru",
    "sv": "se",
    "th": "th",
    "tr": "tr",
    "uk": "ua",
    "vi": "vn",
    "zh": "cn hk tw",
}


@dataclass(frozen=True)
class LanguageIdConfig:
    """Evidence weights and filter settings for language identification.

    The reliabilities are the probabilities that a declared language or a TLD indicates the correct language.
    ``smoothing`` is the pseudo-count, in documents, of the domain prior for a host and of the corpus prior for a domain.
    A document is kept if its language meets ``min_confidence`` and is in ``wanted`` (any known language if empty).
    """

    declared_reliability: float = 0.9
    suffix_reliability: float = 0.7
    smoothing: float = 10.0
    min_confidence: float = 0.65
    wanted: Sequence[str] = ()


def identify_languages(
    docs: DataFrame,
    model: TrigramModel,
    config: LanguageIdConfig = LanguageIdConfig(),
    host: Column | None = None,
    declared_language: Column | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``digest``, the most probable ``language``, its ``confidence`` and a ``kept`` flag per row.

    ``text_language`` is the prediction from the text alone. A text that is null, has no letters, or scores below the
    uniform baseline for every known language is labeled ``und`` and not kept. Ties go to the first language in the
    model. Duplicate rows all count towards their host's prior.

    Args:
        host: each row's host or other source name. Rows with a null host fall back to the corpus prior.
        declared_language: each row's declared language tag. Nulls contribute no evidence.
    """
    languages = model.languages

    def score_batch(batch: pa.RecordBatch) -> list[np.ndarray | pa.Array]:
        letter_counts, log_odds = model.log_likelihoods(batch["text"])
        return [
            letter_counts,
            Ragged.of_lengths(
                log_odds.ravel(), [len(languages)] * len(letter_counts)
            ).to_lists(),
        ]

    null_string = F.lit(None).cast("string")
    host = F.nullif(
        F.lower((null_string if host is None else host).cast("string")), F.lit("")
    ).alias("host")
    declared_language = parse_language_code(
        null_string if declared_language is None else declared_language
    ).alias("declared")
    df = docs.select("doc_id", sanitize_text(), host, declared_language).withColumn(
        "digest", text_digest()
    )
    df = map_texts(df, score_batch, "letters bigint, text_odds array<double>")

    tld_mapping = ",".join(
        f"{tld}:{code}"
        for code, tlds in TLDS_BY_LANGUAGE.items()
        for tld in tlds.split()
    )
    df = df.withColumn(
        "suggested",
        F.try_element_at(F.str_to_map(F.lit(tld_mapping)), extract_tld(F.col("host"))),
    )
    signals = [
        ("declared", config.declared_reliability),
        ("suggested", config.suffix_reliability),
    ]
    doc_log_odds = F.zip_with(
        "text_odds",
        F.lit(list(languages)),
        lambda odds, language: odds
        + sum(
            _log_likelihood_ratio(F.col(name), reliability, language, languages)
            for name, reliability in signals
        ),
    )
    df = df.withColumns(
        {"own_odds": doc_log_odds, "domain": extract_registered_domain(F.col("host"))}
    )
    df = materialize(
        df.withColumn("vote", _softmax(F.col("own_odds"), F.signum("letters")))
    )

    priors_df = _add_host_priors(df, len(languages), config.smoothing)
    posterior = _softmax(
        F.zip_with("own_odds", "prior", lambda odds, prior: odds + F.log(prior)),
        F.lit(1.0),
    )
    has_letters = F.col("letters") > 0
    predictions_df = priors_df.withColumn("posterior", posterior).select(
        "doc_id",
        "digest",
        F.when(has_letters, _argmax_language(F.col("posterior"), languages))
        .otherwise(UNDETERMINED)
        .alias("language"),
        F.when(has_letters, F.round(F.array_max("posterior"), 9))
        .otherwise(0.0)
        .alias("confidence"),
        _argmax_language(F.col("text_odds"), languages).alias("text_language"),
    )
    is_allowed = (
        F.col("language").isin(list(config.wanted))
        if config.wanted
        else F.col("language") != UNDETERMINED
    )
    return predictions_df.withColumn(
        "kept", is_allowed & (F.col("confidence") >= config.min_confidence)
    )


def identify_page_languages(
    pages: DataFrame, model: TrigramModel, config: LanguageIdConfig = LanguageIdConfig()
) -> DataFrame:
    """Run ``identify_languages`` on pages (``page_id``, ``url``, ``html``) using text, declared language, TLD and host."""
    docs = pages.select(
        F.col("page_id").alias("doc_id"),
        extract_page_text(F.col("html")).alias("text"),
        "url",
        "html",
    )
    predictions_df = identify_languages(
        docs,
        model,
        config,
        extract_host(F.col("url")),
        extract_declared_language(F.col("html")),
    )
    return predictions_df.withColumnRenamed("doc_id", "page_id")


def filter_by_language(
    docs: DataFrame,
    model: TrigramModel,
    config: LanguageIdConfig = LanguageIdConfig(),
    host: Column | None = None,
    declared_language: Column | None = None,
) -> DataFrame:
    """Return the rows that ``identify_languages`` keeps. Rows sharing an ID and text are all dropped if any is rejected."""
    predictions_df = identify_languages(docs, model, config, host, declared_language)
    return anti_join_docs(
        docs,
        materialize(predictions_df.select("doc_id", "digest", "kept")).where(
            ~F.col("kept")
        ),
    )


def _add_host_priors(df: DataFrame, num_languages: int, smoothing: float) -> DataFrame:
    """Add a leave-one-out ``prior``, excluding each row's own ``vote`` at every level to avoid double counting."""

    def sum_elementwise(column: str, alias: str) -> Column:
        return F.array(
            *(F.sum(F.col(column)[index]) for index in range(num_languages))
        ).alias(alias)

    host_votes_df = materialize(
        df.groupBy("host", "domain").agg(sum_elementwise("vote", "host_votes"))
    )
    domain_votes_df = materialize(
        host_votes_df.groupBy("domain").agg(
            sum_elementwise("host_votes", "domain_votes")
        )
    )
    corpus_votes = [
        votes or 0.0
        for votes in domain_votes_df.agg(
            sum_elementwise("domain_votes", "votes")
        ).first()[0]
    ]
    df = lookup_all(
        df, [(host_votes_df.drop("domain"), ["host"]), (domain_votes_df, ["domain"])]
    )
    df = df.withColumn("prior", F.array_repeat(F.lit(1 / num_languages), num_languages))
    for votes in (
        F.lit(corpus_votes),
        F.coalesce("domain_votes", "vote"),
        F.coalesce("host_votes", "vote"),
    ):
        other_votes = F.zip_with(
            votes,
            "vote",
            lambda all_votes, own_vote: F.greatest(all_votes - own_vote, F.lit(0.0)),
        )
        weights = F.zip_with(
            other_votes,
            "prior",
            lambda count, parent_prior: count + smoothing * parent_prior,
        )
        df = df.withColumn("prior", _normalize_weights(weights, F.lit(1.0)))
    return df


def _log_likelihood_ratio(
    signal: Column, reliability: float, language: Column, languages: Sequence[str]
) -> Column:
    """Return a metadata signal's log-likelihood ratio for ``language``. Languages not in the model map to ``und``."""
    ratio = reliability * max(len(languages) - 1, 1) / (1 - reliability)
    signal_language = F.when(~signal.isin(list(languages)), UNDETERMINED).otherwise(
        signal
    )
    return F.when(signal_language == language, math.log(ratio)).otherwise(0.0)


def _softmax(log_odds: Column, total: Column) -> Column:
    max_log_odds = F.array_repeat(F.array_max(log_odds), F.size(log_odds))
    return _normalize_weights(
        F.zip_with(log_odds, max_log_odds, lambda x, x_max: F.exp(x - x_max)), total
    )


def _normalize_weights(weights: Column, total: Column) -> Column:
    factor = total / F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight)
    return F.zip_with(
        weights,
        F.array_repeat(factor, F.size(weights)),
        lambda weight, scale: weight * scale,
    )


def _argmax_language(scores: Column, languages: Sequence[str]) -> Column:
    return F.element_at(
        F.lit(list(languages)),
        F.array_position(scores, F.array_max(scores)).cast("int"),
    )
