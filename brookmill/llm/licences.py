"""Detect licences by sentence matching (German, Manabe and Inoue, 2010), using only column expressions.

Text is split into sentences, and each is normalised and mapped to the ids of the sentence patterns it matches. The
resulting sequence is rewritten by the ordered rules in :mod:`brookmill.llm.licence_rules`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brookmill.functions.names import field, bind_once
from brookmill.llm.arrays import with_struct_fields
from brookmill.llm.licence_rules import (
    CATEGORIES,
    NEGATION,
    DISCLAIMER,
    HINTS,
    LEGAL_WORDS,
    ALL_RIGHTS_RESERVED_RULE,
    RULES,
    SENTENCE_PATTERNS,
    Rule,
)

UNKNOWN = "Unknown"

# Sentences end at a full stop (except in "v. 2.0") or a line with only comment markers. Other newlines are line wraps.
_SENTENCE_END = r"\.(?<!\bv\.)[^\p{L}\p{N}\s]*\s|\n[^\p{L}\p{N}\n]*\n"
_SPDX_TAG = r"(?i)SPDX-License-Identifier:[ \t]*([(]*[\w.+-]+[)]*(?: (?:OR|AND|WITH) [(]*[\w.+-]+[)]*)*+)"


def scan_licences(
    documents: DataFrame, text_column: str = "text", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add ``licences``, their most restrictive ``licence_category``, and the matched ``licence_sentences`` in order.

    Licences are sorted SPDX names detected by ``rules`` or SPDX tags; a name is unversioned if the text states no
    version. Unrecognised legal sentences are reported as ``Unknown``, and a text with no other matches gets the
    category ``unknown``. Texts that are null, empty or have no legal sentences get empty arrays and the category
    ``none``.

    The full text of each row is scanned independently, without a shuffle. Existing columns with the same names as the
    output columns are overwritten.
    """
    text = field(text_column)
    sentences = bind_once(
        F.lower(text),
        lambda lowered: F.when(
            _may_contain_legal_text(lowered), _extract_sentence_ids(lowered)
        ),
    )

    def classify(sentence_ids: Column) -> Column:
        licences = F.array_sort(
            F.array_union(
                _apply_rules(sentence_ids, rules), _extract_spdx_licences(text)
            )
        )
        resolved = bind_once(
            licences, lambda names: _resolve_licences(names, sentence_ids)
        )
        result = bind_once(resolved, lambda names: build_result(names, sentence_ids))
        return F.when(F.size(sentence_ids) > 0, result).otherwise(
            build_result(_empty_string_array(), _empty_string_array())
        )

    def build_result(licences: Column, sentence_ids: Column) -> Column:
        category = F.coalesce(
            _most_restrictive_category(licences, rules),
            F.when(F.size(sentence_ids) > 0, "unknown"),
            F.lit("none"),
        )
        return F.struct(
            licences.alias("licences"),
            category.alias("licence_category"),
            sentence_ids.alias("licence_sentences"),
        )

    return with_struct_fields(
        documents, F.explode(F.array(bind_once(sentences, classify)))
    )


def _empty_string_array() -> Column:
    return F.array().cast("array<string>")


def _may_contain_legal_text(lowered: Column) -> Column:
    """Check whether the text contains a legal keyword or licence hint.

    The JVM regex engine would try every keyword at every position. A two-letter lookahead at the start of each word
    rules out nearly all positions.
    """
    keywords = [*LEGAL_WORDS, *HINTS]
    first_chars, second_chars = (
        "".join(sorted({keyword[i] for keyword in keywords})) for i in (0, 1)
    )
    return lowered.rlike(
        f"(?<![a-z])(?=[{first_chars}][{second_chars}])(?:{'|'.join(keywords)})"
    )


def _extract_sentence_ids(lowered: Column) -> Column:
    def normalise(sentence: Column) -> Column:
        return F.replace(
            F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "),
            F.lit("licenc"),
            F.lit("licens"),
        )

    def classify_sentence(sentence: Column) -> Column:
        def matches(pattern: str) -> Column:
            return sentence.rlike(rf"\b(?:{pattern})\b")

        matched_ids = F.array_compact(
            F.array(
                *(
                    F.when(matches(pattern), name)
                    for name, pattern in SENTENCE_PATTERNS.items()
                )
            )
        )
        fallback = F.array_compact(
            F.array(
                F.when(
                    sentence.rlike("|".join(LEGAL_WORDS)) & ~matches(DISCLAIMER),
                    UNKNOWN,
                )
            )
        )
        return bind_once(
            matched_ids,
            lambda ids: F.when((F.size(ids) > 0) & ~matches(NEGATION), ids).otherwise(
                fallback
            ),
        )

    sentences = F.filter(
        F.transform(F.split(lowered, _SENTENCE_END), normalise), _may_contain_legal_text
    )
    return F.flatten(F.transform(sentences, classify_sentence))


def _apply_rules(sentence_ids: Column, rules: Sequence[Rule]) -> Column:
    """Find licences by joining the sentence ids into a string and replacing each rule's matches, in rule order."""
    sequence = F.array_join(
        F.transform(sentence_ids, lambda name: F.format_string("<%s>", name)), ""
    )
    for rule in rules:
        patterns = (
            f"(?:<{name[:-1]}>)?" if name.endswith("?") else f"<{name}>"
            for name in rule.sentences.split()
        )
        sequence = F.regexp_replace(sequence, "".join(patterns), f"[{rule.licence}]")
    return F.regexp_extract_all(sequence, F.lit(r"\[(.*?)\]"))


def _extract_spdx_licences(text: Column) -> Column:
    expressions = F.array_join(F.regexp_extract_all(text, F.lit(_SPDX_TAG)), " ")
    names = F.regexp_replace(expressions, r"(?i) (OR|AND|WITH \S+)\b", "")
    return F.regexp_extract_all(names, F.lit(r"([\w.-]*\w\+?)"))


def _resolve_licences(names: Column, sentence_ids: Column) -> Column:
    """Drop unversioned names that also appear with a version. If there are no names, try the all-rights-reserved rule."""
    base_names = F.transform(
        names, lambda name: F.regexp_extract(name, r"^(.+?)-\d", 1)
    )
    use_fallback = (F.size(names) == 0) & F.array_contains(
        sentence_ids, ALL_RIGHTS_RESERVED_RULE.sentences
    )
    return F.when(
        use_fallback, F.array(F.lit(ALL_RIGHTS_RESERVED_RULE.licence))
    ).otherwise(F.array_except(names, base_names))


def _most_restrictive_category(licences: Column, rules: Sequence[Rule]) -> Column:
    ranks = {
        rule.licence: CATEGORIES.index(rule.category)
        for rule in (*rules, ALL_RIGHTS_RESERVED_RULE)
    }
    rank_map = F.map_from_arrays(F.lit(list(ranks)), F.lit(list(ranks.values())))

    def get_rank(name: Column) -> Column:
        base_name = F.regexp_extract(name, r"^(.+?)-\d", 1)
        return F.coalesce(
            *(F.try_element_at(rank_map, key) for key in (name, base_name)),
            F.lit(CATEGORIES.index("unknown")),
        )

    return F.get(F.lit(list(CATEGORIES)), F.array_min(F.transform(licences, get_rank)))
