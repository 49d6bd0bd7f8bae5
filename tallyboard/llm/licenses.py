"""Recognising licences from their sentences (after German et al., 2010), in SQL functions alone.

A text is cut into sentences. Each is normalised and mapped to the identifiers of the known licence sentences that it
matches, and ordered rules then rewrite that sequence into licence names. Wrapped lines, comment markers, case and
punctuation therefore do not matter, while a missing or added clause does. There is no shuffle, and a text without any
legal keyword or phrase, which no built-in sentence can match, costs a single search.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    create_map,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    trim,
    when,
)

from tallyboard.functions.names import as_column
from tallyboard.llm.columns import evaluate_once, with_struct_fields
from tallyboard.llm.license_rules import (
    CUES,
    KEYWORDS,
    PROSE,
    RULES,
    SENTENCE_PATTERNS,
    LICENSE_TERMS,
    UNRECOGNISED,
    LicenseRule,
)

# A full stop ends no sentence after an initial, an abbreviation or the number of a clause.
_SENTENCE_END_PATTERN = r"\.(?<!(?:^|\W)(?i:[a-z]|inc|ltd|corp|ver)\.)(?<!\n\W{0,9}\d\.)\s|[!?]\s|\n[^\w\n]*+\n"
_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}]++"


def _normalize_sentence(sentence: Column) -> Column:
    words = regexp_replace(lower(sentence), _NON_ALPHANUMERIC_PATTERN, " ")
    return trim(replace(words, lit("licenc"), lit("licens")))


def _build_sentence_id_sequence(
    text: Column, sentences: Mapping[str, str], keywords: Sequence[str]
) -> Column:
    """The identifiers of the text's sentences, each followed by a space; empty if none speaks of licensing."""
    legal = f"(?i){'|'.join(keywords)}"
    cues = "|".join(
        dict.fromkeys(
            [*keywords, *(cue.replace(" ", _NON_ALPHANUMERIC_PATTERN) for cue in CUES)]
        )
    )
    built_in = set(sentences.values()) <= set(SENTENCE_PATTERNS.values())

    def may_match(passage: Column) -> Column:
        return passage.rlike(f"(?i){cues}") if built_in else passage.isNotNull()

    def identifiers(normalised: Column) -> Column:
        matches = (
            when(normalised.rlike(rf"\b(?:{pattern})\b"), name)
            for name, pattern in sentences.items()
        )
        return concat_ws(" ", *matches)

    def identify(sentence: Column) -> Column:
        known = evaluate_once(_normalize_sentence(sentence), identifiers)
        named = evaluate_once(
            known,
            lambda names: when(names != "", names).when(
                sentence.rlike(legal), UNRECOGNISED
            ),
        )
        return coalesce(
            when(may_match(sentence), named), when(sentence.rlike(r"\w"), PROSE)
        )

    sequence = concat(
        array_join(transform(split(text, _SENTENCE_END_PATTERN), identify), " "),
        lit(" "),
    )
    return when(
        may_match(text), regexp_replace(sequence, f"{PROSE} (?={PROSE} )", "")
    ).otherwise("")


def _match_licenses(sequence: Column, rules: Sequence[LicenseRule]) -> Column:
    for rule in rules:
        sequence = regexp_replace(
            sequence, rf"(?<!\S)(?:{rule.sequence}) ", f"<{rule.license}> "
        )
    return array_distinct(regexp_extract_all(sequence, lit("<([^>]+)>")))


def scan_licenses(
    documents: DataFrame,
    text: str = "text",
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Add the ``licenses`` that each whole text states, the strictest of their ``terms``, and its ``sentence_ids``.

    Licences are SPDX identifiers, each once, in the order of the text. ``sentence_ids`` lists the legal sentences,
    with ``unrecognised`` for those worth a look by hand. A text that states no licence, or is null or empty, has no
    licences and null terms. Repeated rows are each scanned, and an empty table stays empty.

    ``keywords`` only decide which unknown sentences are listed as ``unrecognised``; a known sentence needs none.
    """
    strictness = create_map(
        *(
            lit(value)
            for rule in rules
            for value in (rule.license, LICENSE_TERMS.index(rule.terms))
        )
    )

    def findings(sequence: Column, licenses: Column) -> Column:
        strictest = array_max(transform(licenses, lambda name: strictness[name]))
        return struct(
            licenses.alias("licenses"),
            get(lit(list(LICENSE_TERMS)), strictest).alias("terms"),
            array_remove(regexp_extract_all(sequence, lit(r"(\S+)")), PROSE).alias(
                "sentence_ids"
            ),
        )

    def apply_rules(sequence: Column) -> Column:
        return evaluate_once(
            _match_licenses(sequence, rules),
            lambda licenses: findings(sequence, licenses),
        )

    return with_struct_fields(
        documents,
        evaluate_once(
            _build_sentence_id_sequence(as_column(text), sentences, keywords),
            apply_rules,
        ),
    )
