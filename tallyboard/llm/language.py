"""Language identification by Bayesian fusion of four kinds of evidence.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(suffix | language) * P(language | host)

The text likelihood dominates for long texts, while metadata decides short or ambiguous ones. The host prior is
estimated from the corpus itself. Each text contributes its likelihoods as soft votes, which are summed per host,
domain, suffix and corpus. Each level is smoothed towards its parent, so hosts with few pages back off to their domain.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrays_zip,
    coalesce,
    col,
    greatest,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    transform,
    when,
    zip_with,
)

from tallyboard.functions.names import ColumnOrName, as_column
from tallyboard.llm.columns import (
    evaluate_once,
    pack_columns,
    unpack_columns,
    with_struct_fields,
)
from tallyboard.llm.trigrams import UNDETERMINED, TrigramModel, language_code
from tallyboard.llm.urls import host_domain, host_name, host_suffix, url_host
from tallyboard.operators.skew import balanced_join
from tallyboard.scratch import materialize

# Country-code TLDs where one language clearly dominates.
NATIONAL_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

_HOST_LEVELS = ("suffix", "domain", "host")
_ROOT_LANGUAGE_PATTERN = r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([\w-]+)"""
_META_LANGUAGE_PATTERN = (
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([\w-]+)"""
)
_MARKUP_PATTERN = (
    r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)|&#?\w++;"
)


@dataclass(frozen=True)
class EvidenceWeights:
    """Weights for the metadata signals used in language identification.

    A declared language or country-code TLD multiplies the odds of the matching language by its likelihood ratio.
    ``smoothing`` is the pseudo-count, in texts, given to the parent level when estimating each level's prior.
    """

    declared_ratio: float = 30.0
    suffix_ratio: float = 8.0
    smoothing: float = 10.0
    suffixes: Mapping[str, Sequence[str]] = field(
        default_factory=NATIONAL_SUFFIXES.copy
    )


def extract_declared_language(html: ColumnOrName) -> Column:
    """Extract the root element's language tag, falling back to a content-language meta tag, then an empty string."""
    root_language, meta_language = (
        regexp_extract(as_column(html), pattern, 1)
        for pattern in (_ROOT_LANGUAGE_PATTERN, _META_LANGUAGE_PATTERN)
    )
    return coalesce(nullif(root_language, lit("")), meta_language)


def _null_as_empty(column: ColumnOrName | None) -> Column:
    return lit("") if column is None else coalesce(as_column(column), lit(""))


def _normalize_odds(odds: Column) -> Column:
    """Normalize ``odds`` to sum to 1."""

    def normalize(values: Column) -> Column:
        return aggregate(
            values,
            lit(0.0),
            lambda acc, x: acc + x,
            lambda total: transform(values, lambda value: value / total),
        )

    return evaluate_once(odds, normalize)


def _sum_votes(num_languages: int) -> Column:
    return array(
        *(
            coalesce(F.sum(col("votes")[index]), lit(0.0))
            for index in range(num_languages)
        )
    ).alias("votes")


def _aggregate_host_votes(
    scored: DataFrame, num_languages: int
) -> tuple[DataFrame, list[float]]:
    """Return a per-host DataFrame of host, domain and suffix vote totals, and the corpus-wide totals."""
    host_votes = materialize(
        scored.groupBy(*_HOST_LEVELS).agg(_sum_votes(num_languages))
    )
    vote_totals = host_votes.withColumnRenamed("votes", "host_votes")
    for level in ("domain", "suffix"):
        level_votes = (
            host_votes.groupBy(level)
            .agg(_sum_votes(num_languages))
            .withColumnRenamed("votes", f"{level}_votes")
        )
        vote_totals = balanced_join(vote_totals, level_votes, [level])
    return (
        materialize(vote_totals.drop("domain", "suffix")),
        host_votes.agg(_sum_votes(num_languages)).first()["votes"],
    )


def _with_host_prior(
    scored: DataFrame, num_languages: int, smoothing: float
) -> DataFrame:
    """Add a leave-one-out ``prior``, so that a text's own likelihoods are not counted twice."""
    host_votes, corpus_votes = _aggregate_host_votes(scored, num_languages)
    own_votes = coalesce("votes", lit([0.0] * num_languages))
    prior = lit([1 / num_languages] * num_languages)
    for votes in (
        lit(corpus_votes),
        *(col(f"{level}_votes") for level in _HOST_LEVELS),
    ):
        other_votes = zip_with(
            votes, own_votes, lambda total, own: greatest(total - own, lit(0.0))
        )
        prior = _normalize_odds(
            zip_with(
                other_votes,
                prior,
                lambda observed, parent: observed + smoothing * parent,
            )
        )
    return balanced_join(scored, host_votes, ["host"]).withColumn("prior", prior)


def _hint_likelihood_ratios(
    languages: Sequence[str], evidence: EvidenceWeights
) -> Column:
    def likelihood_ratio(language: str) -> Column:
        declared_ratio = when(
            col("declared") == language, evidence.declared_ratio
        ).otherwise(1.0)
        suffix_matches = col("suffix").isin(*evidence.suffixes.get(language, ()))
        return declared_ratio * when(suffix_matches, evidence.suffix_ratio).otherwise(
            1.0
        )

    return array(*map(likelihood_ratio, languages))


def _with_predicted_language(
    with_prior: DataFrame, languages: Sequence[str], evidence: EvidenceWeights
) -> DataFrame:
    """Add the ``language`` with the highest posterior, and that posterior as ``confidence``."""
    adjusted_prior = zip_with(
        "prior",
        _hint_likelihood_ratios(languages, evidence),
        lambda prior, ratio: prior * ratio,
    )
    posterior = _normalize_odds(
        zip_with(adjusted_prior, "votes", lambda odds, likelihood: odds * likelihood)
    )
    prediction = array_max(arrays_zip(posterior, lit(list(languages))))
    return (
        with_struct_fields(
            with_prior, prediction.cast("struct<confidence: double, language: string>")
        )
        .fillna({"confidence": 0.0, "language": UNDETERMINED})
        .withColumn("confidence", F.round("confidence", 6))
    )


def identify_language(
    rows: DataFrame,
    model: TrigramModel,
    text: ColumnOrName = "text",
    declared: ColumnOrName | None = None,
    host: ColumnOrName | None = None,
    wanted: Sequence[str] | None = None,
    min_confidence: float = 0.8,
    evidence: EvidenceWeights = EvidenceWeights(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add each row's most probable ``language``, its posterior ``confidence`` and whether it is ``accepted``.

    ``declared`` is a language tag, and ``host`` can be any source identifier. A row is accepted if its language is in
    ``wanted`` (default: all known languages) with at least ``min_confidence``. ``keep`` selects the input columns to
    pass through.

    Texts are not truncated. Text that matches no known language is labelled ``und``. Text that is null, empty or has
    no letters is also ``und``, with confidence 0, and does not contribute to the priors. A missing declaration has no
    effect, and rows without a host are grouped together. Duplicate rows each contribute to the priors and get the same
    result. Ties resolve to the language that sorts last. Empty input produces empty output.
    """
    scored = pack_columns(
        rows,
        keep,
        votes=model.likelihoods(text),
        declared=language_code(_null_as_empty(declared)),
        host=host_name(_null_as_empty(host)),
    ).withColumns(
        {"domain": host_domain(col("host")), "suffix": host_suffix(col("host"))}
    )
    # When all columns are kept, recomputing the scores is cheaper than materializing a copy of the corpus.
    with_prior = _with_host_prior(
        materialize(scored) if keep else scored,
        len(model.languages),
        evidence.smoothing,
    )
    is_allowed = col("language").isin(
        *(model.languages[:-1] if wanted is None else wanted)
    )
    is_accepted = is_allowed & (col("confidence") >= min_confidence)
    return unpack_columns(
        _with_predicted_language(with_prior, model.languages, evidence),
        "language",
        "confidence",
        accepted=is_accepted,
    )


def identify_page_language(
    pages: DataFrame,
    model: TrigramModel,
    html: str = "html",
    url: str = "url",
    **options,
) -> DataFrame:
    """Run :func:`identify_language` on raw HTML pages, using their visible text, declared language and URL host."""
    visible_text = regexp_replace(as_column(html), _MARKUP_PATTERN, " ")
    return identify_language(
        pages,
        model,
        visible_text,
        extract_declared_language(html),
        url_host(url),
        **options,
    )


def filter_by_language(
    rows: DataFrame,
    model: TrigramModel,
    text: ColumnOrName = "text",
    declared: ColumnOrName | None = None,
    host: ColumnOrName | None = None,
    label: str = "lang",
    **options,
) -> DataFrame:
    """Return the rows accepted by :func:`identify_language`, with the predicted language in the ``label`` column."""
    packed = pack_columns(
        rows,
        text=as_column(text),
        declared=_null_as_empty(declared),
        host=_null_as_empty(host),
    )
    accepted = identify_language(
        packed, model, "text", "declared", "host", **options
    ).filter("accepted")
    return unpack_columns(accepted, **{label: col("language")})
