"""Identify the language of web pages from their text, markup and URL.

A language's posterior is the product of three factors: the likelihood of the visible text, the
likelihood of the declared language as estimated from this corpus, and the language's prior on the
page's host. Priors are smoothed hierarchically: host towards domain, domain towards TLD, and TLD
towards the corpus. The text likelihood dominates for long texts; short ones rely on the rest.
"""

from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from headroom.cluster import save_step
from headroom.llm.columns import TEXT, with_struct_fields, make_text_udf, sanitize_text
from headroom.llm.inputs import read_corpus
from headroom.llm.words import sizes_to_bounds, run_sums, text_slices
from headroom.operators.frames import to_aliased_columns, project, aggregate_by
from headroom.operators.joins import lookup_join

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Country-code TLDs with a single dominant language, keyed by that language.
TLDS_BY_LANGUAGE = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_NGRAM_BYTES = 4
_BUCKET_BITS = 16
_SLICE_BYTES = 2 << 20
_SMOOTHING = 0.1

# Matches comments, scripts, styles, tags and out-of-range character references. Unclosed markup
# extends to the end of the page.
_MARKUP_PATTERN = (
    r"(?is)<!--.*?(-->|\z)|<(script|style)\b.*?(</\2\s*>|\z)|<[a-z/!?][^>]*+>?|&#\d{9,}"
)
_LANG_DECLARATION_PATTERNS = (
    r"(?i)<html\b[^<>]*?[\s:]lang\s*=\W{0,3}([a-z]{2,3})(?![a-z])",
    r"(?i)<meta\b[^<>]*?content-language[^<>]*?content\s*=\W{0,3}([a-z]{2,3})(?![a-z])",
)
_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
# Matches the registrable domain: one label plus the TLD or a second-level suffix such as co.uk.
_DOMAIN_PATTERN = (
    r"(?<![^.])([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
)


class LanguageProfiles(NamedTuple):
    """Log probabilities of hashed byte 4-grams, with one row per language."""

    languages: list[str]
    log_shares: np.ndarray

    def likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each text's likelihoods normalized to sum to 1, or all zeros if it is too short."""
        buckets, offsets = _hash_ngrams(texts)
        # N-grams overlap, so divide by their length to avoid counting each byte several times.
        log_probs = np.column_stack(
            [run_sums(row[buckets], offsets) for row in self.log_shares]
        )
        odds = np.exp((log_probs - log_probs.max(axis=1, keepdims=True)) / _NGRAM_BYTES)
        return odds / odds.sum(axis=1, keepdims=True) * (np.diff(offsets) > 0)[:, None]


def fit_profiles(docs_df: DataFrame) -> LanguageProfiles:
    """Fit an n-gram profile per `lang` on the full texts, ignoring rows with no language or text."""
    language = "regexp_extract(lower(trim(lang)), '^[a-z]*', 0)"
    labelled_df = project(docs_df, language=language, text=TEXT).filter(
        "language != ''"
    )
    distinct_languages = (
        labelled_df.select("language").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(distinct_languages) > MAX_LANGUAGES:
        raise ValueError(f"the texts have more than {MAX_LANGUAGES} languages")

    counts_df = labelled_df.mapInArrow(
        _count_ngrams, "language string, bucket long, count long"
    )
    totals = aggregate_by(
        counts_df, ["language", "bucket"], count="sum(count)"
    ).toArrow()
    languages, language_indices = np.unique(
        totals["language"].to_numpy(), return_inverse=True
    )
    counts = np.zeros((len(languages), 1 << _BUCKET_BITS))
    counts[language_indices, totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    # Mix in the pooled profile at a fixed weight so unseen n-grams don't favour low-resource languages.
    language_probs = counts / counts.sum(axis=1, keepdims=True)
    pooled_probs = (language_probs.sum(axis=0) + 2.0**-_BUCKET_BITS) / (
        len(languages) + 1
    )
    smoothed_probs = (1 - _SMOOTHING) * language_probs + _SMOOTHING * pooled_probs
    return LanguageProfiles(
        languages.tolist(), np.log(smoothed_probs).astype(np.float32)
    )


def identify_languages(
    pages_df: DataFrame,
    profiles: LanguageProfiles,
    prior_weight: float = 5,
    hint_weight: float = 0.8,
) -> DataFrame:
    """Predict a `language` and `confidence` for each row of `pages_df` (page_id, url, html).

    Also returns `page_id`, `host`, `declared_language` and `text_language`, the text-only
    prediction. `prior_weight` is the pseudocount, in pages, given to the parent group's prior.
    `hint_weight` is the weight of a declared language or country-code TLD in the prior, which
    observed pages can outweigh. Each page is left out of its own priors. Null or unparseable URLs
    and markup contribute no evidence, ties are broken alphabetically, and empty profiles yield
    `UNDETERMINED` for every page. Every row is processed in full and counted, even with a null or
    duplicate ID. Other columns are ignored, and empty input produces empty output.
    """
    features_df = _extract_page_features(pages_df)
    passthrough_columns = ("page_id", "host", "declared_language")
    if not profiles.languages:
        defaults = {"text_language": "string(NULL)", "language": f"'{UNDETERMINED}'"}
        return project(features_df, *passthrough_columns, **defaults, confidence="0D")

    def score_texts(texts: pa.Array) -> dict:
        unescaped = pa.array(map(unescape, texts.to_pylist()), pa.string())
        return {"votes": list(profiles.likelihoods(unescaped))}

    scored_df = with_struct_fields(
        features_df, make_text_udf("votes array<double>", lambda: score_texts)("text")
    )
    likelihoods_df = save_step(scored_df.drop("text"))
    languages = f"array({', '.join(map(repr, profiles.languages))})"
    sums = (f"coalesce(sum(votes[{n}]), 0)" for n in range(len(profiles.languages)))
    soft_counts = f"array({', '.join(sums)})"
    corpus_counts = np.array(likelihoods_df.selectExpr(soft_counts).first()[0]) + 1

    def build_hint_prior(language: str) -> str:
        mixture = (
            f"{1 - hint_weight}D * share + if(name = {language}, {hint_weight}D, 0)"
        )
        prior = f"zip_with(overall, {languages}, (share, name) -> {mixture})"
        return f"if(array_contains({languages}, {language}), {prior}, overall)"

    tld_entries = (
        f"'{tld}', '{name}'"
        for name, tlds in TLDS_BY_LANGUAGE.items()
        for tld in tlds.split()
    )
    df = likelihoods_df.withColumn(
        "overall", lit((corpus_counts / corpus_counts.sum()).tolist())
    )
    for group, parent_prior in (
        ("declared_language", build_hint_prior("declared_language")),
        ("suffix", build_hint_prior(f"map({', '.join(tld_entries)})[suffix]")),
        ("domain", "suffix_shares"),
        ("host", "domain_shares"),
    ):
        counts_df = aggregate_by(
            likelihoods_df.filter(f"{group} IS NOT NULL"), [group], tally=soft_counts
        )
        leave_one_out = (
            "zip_with(tally, votes, (total, own) -> greatest(total - own, 0))"
        )
        smoothed = f"zip_with({leave_one_out}, {parent_prior}, (n, share) -> n + {prior_weight}D * share)"
        priors = {
            f"{group}_shares": f"coalesce({_normalize_weights(smoothed)}, {parent_prior})"
        }
        df = with_struct_fields(
            lookup_join(df, counts_df, [group]), struct(*to_aliased_columns(**priors))
        ).drop("tally")

    # By Bayes' rule, P(declaration | language) is proportional to P(language | declaration) / P(language).
    joint = """transform(host_shares, (prior, n) -> prior
        * if(array_max(votes) > 0, votes[n], 1) * declared_language_shares[n] / overall[n])"""

    def get_top_language(probs: str) -> str:
        return (
            f"element_at({languages}, int(array_position({probs}, array_max({probs}))))"
        )

    return project(
        with_struct_fields(
            df, struct(*to_aliased_columns(posterior=_normalize_weights(joint)))
        ),
        *passthrough_columns,
        text_language=f"if(array_max(votes) > 0, {get_top_language('votes')}, NULL)",
        language=get_top_language("posterior"),
        confidence="array_max(posterior)",
    )


def _normalize_weights(weights: str) -> str:
    """Normalize an array of weights to sum to 1."""
    divide = "total -> transform(weights, weight -> weight / total)"
    normalized = f"aggregate(weights, 0D, (total, weight) -> total + weight, {divide})"
    return f"transform(array({weights}), weights -> {normalized})[0]"


def _extract_page_features(pages_df: DataFrame) -> DataFrame:
    """Extract each page's visible text, declared language and URL components."""

    def extract_match(source: str, pattern: str) -> str:
        return f"nullif(lower(regexp_extract({source}, r'{pattern}', 1)), '')"

    html = sanitize_text("html")
    declarations = ", ".join(
        extract_match(html, pattern) for pattern in _LANG_DECLARATION_PATTERNS
    )
    return project(
        pages_df.select("page_id", "url", "html"),
        "page_id",
        text=f"regexp_replace({html}, r'{_MARKUP_PATTERN}', ' ')",
        declared_language=f"coalesce({declarations})",
        host=f"trim(TRAILING '.' FROM {extract_match('lower(url)', _HOST_PATTERN)})",
        domain=extract_match("host", _DOMAIN_PATTERN),
        suffix=extract_match("host", r"\.([^.]+)$"),
    )


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hash buckets and per-text offsets, after normalizing case and whitespace."""
    normalized = [
        b" %s " % b" ".join(t.encode().split())
        for t in pc.utf8_lower(texts).to_pylist()
    ]
    sizes = np.array([len(text) for text in normalized])
    buffer = b"".join(normalized) + bytes(_NGRAM_BYTES)
    ngrams = np.ndarray(sizes.sum(), "<u4", buffer, strides=1)
    counts = np.maximum(sizes - _NGRAM_BYTES + 1, 0)
    is_complete = np.tile([True, False], len(sizes)).repeat(
        np.c_[counts, sizes - counts].ravel()
    )
    buckets = ngrams[is_complete] * np.uint32(0x9E3779B1) >> np.uint32(
        32 - _BUCKET_BITS
    )
    return buckets.astype(np.intp), sizes_to_bounds(counts)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(int)
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for chunk in text_slices(texts, _SLICE_BYTES):
                counts[language] += np.bincount(
                    _hash_ngrams(texts[chunk])[0], None, 1 << _BUCKET_BITS
                )
    for language, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts)
        languages = pa.repeat(language, len(buckets))
        yield pa.record_batch(
            {"language": languages, "bucket": buckets, "count": bucket_counts[buckets]}
        )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language using profiles fitted on the labelled documents."""
    profiles = fit_profiles(read_corpus(spark, data_dir))
    return identify_languages(read_corpus(spark, data_dir, "pages"), profiles)
