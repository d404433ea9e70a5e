"""Patterns for known licence sentences, and rules that map sentence sequences to licences."""

from __future__ import annotations

from typing import NamedTuple

# From most to least restrictive.
CATEGORIES = (
    "proprietary",
    "restricted",
    "copyleft",
    "weak_copyleft",
    "unknown",
    "permissive",
    "public_domain",
)

# Word prefixes that mark a sentence as legal text. Legal sentences matching no known pattern are classified as unknown.
LEGAL_WORDS = r"licen[cs] unlicen[cs] copyright rights\W+reserved public\W+domain warrant redistribut creative\W+commons".split()

_VERSION = "(?:version |v ?)?"
_GNU = "(?:gnu )?"
_UNDER = (
    "(?:under|licensed|subject to|governed by|license)(?: the terms of)?(?: the| an?)? "
)
_CREATIVE_COMMONS = "(?:cc by|creative commons attribution)"

# Maps sentence ids to regexes for the wording in licence texts and standard notices. Patterns match whole words in a
# normalised sentence: lowercase, alphanumeric, single-spaced, and using the spelling "license".
SENTENCE_PATTERNS = {
    "Copyright": r"copyright (?:c )?\d{4}",
    "AllRights": "all rights reserved",
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": "above copyright notice and this permission notice shall be included",
    "MitName": f"{_UNDER}mit|mit licensed?",
    "IscGrant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "IscName": f"{_UNDER}isc|isc license",
    "BsdGrant": "redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": "redistributions of source code must retain",
    "BsdBinary": "redistributions in binary form must reproduce",
    "BsdAdvertising": "all advertising materials mentioning features or use",
    "BsdEndorsement": "used to endorse or promote products",
    "Bsd2Name": "bsd 2 clause|2 clause bsd|simplified bsd license",
    "Bsd3Name": "bsd 3 clause|3 clause bsd|(?:new|modified) bsd license",
    "Apache2": f"apache (?:software )?(?:license )?{_VERSION}2",
    "Mozilla2": f"(?:mozilla public license|mpl) {_VERSION}2",
    "Eclipse2": f"(?:eclipse public license|epl) {_VERSION}2",
    "Affero": "affero general public license|agpl(?:v3)?",
    "Lesser": "(?:lesser|library) general public license|lgpl(?:v[23])?",
    "Gpl": f"gnu general public license|{_UNDER}{_GNU}gpl(?:v[23])?",
    "Version2": "(?:version |v ?|gpl ?v?|lgpl ?v?)2",
    "Version21": "(?:version |v ?|lgpl ?v?)2 1",
    "Version3": "(?:version |v ?|[al]?gpl ?v?)3",
    "OrLater": "any later version|or later",
    "Attribution": _CREATIVE_COMMONS,
    "NonCommercial": f"{_CREATIVE_COMMONS} (?:nc|non ?commercial)",
    "ShareAlike": f"{_CREATIVE_COMMONS}(?: nc| non ?commercial)? (?:sa|share ?alike)",
    "NoDerivatives": f"{_CREATIVE_COMMONS}(?: nc| non ?commercial)? (?:nd|no ?deriv[a-z]*)",
    "Commons3": f"{_CREATIVE_COMMONS}[a-z ]* 3 0",
    "Commons4": f"{_CREATIVE_COMMONS}[a-z ]* 4 0",
    "CommonsZero": "cc0|creative commons zero",
    "Unlicense": "free and unencumbered software released into the public domain",
    "PublicDomain": "(?:released|placed|dedicated|is) (?:in|into|to) the public domain",
    "Confidential": "proprietary and confidential|unauthori[sz]ed copying",
}
# Boilerplate sentences that grant no licence and may appear anywhere between the sentences of a rule.
DISCLAIMER = "provided (?:[a-z]+ ){0,8}as is|as is basis|without any warranty|in no event|copy of the|except in compliance"
# Matches sentences that mention a licence without granting it.
NEGATION = "(?:not|never|no longer) (?:be )?(?:licensed|released|distributed|available|covered|in the public)"
# Prefilter: a sentence can only match a known pattern if a word in it starts with one of these or of LEGAL_WORDS.
HINTS = (
    *r"permission advertising endorse proprietary unauthori gpl agpl lgpl bsd apache cc\W+by cc0 mpl epl".split(),
    *(rf"{word}.{{0,24}}\b(?:mit|isc)\b" for word in ("under", "subject", "governed")),
)


class Rule(NamedTuple):
    """A licence matching rule. ``sentences`` lists consecutive sentence ids; a trailing ``?`` makes one optional."""

    licence: str
    category: str
    sentences: str


def _build_gnu_rules(
    name: str, category: str, sentence_id: str, versions: dict[str, str]
) -> list[Rule]:
    suffixes = {"or-later": " OrLater", "only": ""}
    return [
        *(
            Rule(
                f"{name}-{version}-{suffix}",
                category,
                f"{sentence_id} {version_ids}{suffix_id}",
            )
            for version, version_ids in versions.items()
            for suffix, suffix_id in suffixes.items()
        ),
        Rule(name, category, sentence_id),
    ]


def _build_creative_commons_rules(
    terms: str, category: str, sentences: str
) -> list[Rule]:
    versions = {"-4.0": " Commons4", "-3.0": " Commons3", "": ""}
    return [
        Rule(f"CC-{terms}{version}", category, sentences + version_id)
        for version, version_id in versions.items()
    ]


# Licences use SPDX names. Rules apply in order and consume their matches, so sequences must precede their subsequences.
RULES = (
    Rule(
        "BSD-4-Clause",
        "permissive",
        "BsdGrant BsdSource BsdBinary BsdAdvertising BsdEndorsement",
    ),
    Rule("BSD-3-Clause", "permissive", "BsdGrant BsdSource BsdBinary BsdEndorsement"),
    Rule("BSD-2-Clause", "permissive", "BsdGrant BsdSource BsdBinary"),
    Rule("BSD-3-Clause", "permissive", "Bsd3Name"),
    Rule("BSD-2-Clause", "permissive", "Bsd2Name"),
    Rule("MIT", "permissive", "MitGrant MitName? MitNotice"),
    Rule("MIT", "permissive", "MitName"),
    Rule("ISC", "permissive", "IscGrant"),
    Rule("ISC", "permissive", "IscName"),
    Rule("Apache-2.0", "permissive", "Apache2"),
    Rule("MPL-2.0", "weak_copyleft", "Mozilla2"),
    Rule("EPL-2.0", "weak_copyleft", "Eclipse2"),
    *_build_gnu_rules("AGPL", "copyleft", "Affero", {"3.0": "Version3"}),
    *_build_gnu_rules(
        "LGPL",
        "weak_copyleft",
        "Lesser",
        {"2.1": "Version2 Version21", "2.0": "Version2", "3.0": "Version3"},
    ),
    *_build_gnu_rules("GPL", "copyleft", "Gpl", {"2.0": "Version2", "3.0": "Version3"}),
    *_build_creative_commons_rules(
        "BY-NC-SA", "restricted", "Attribution NonCommercial ShareAlike"
    ),
    *_build_creative_commons_rules(
        "BY-NC-ND", "restricted", "Attribution NonCommercial NoDerivatives"
    ),
    *_build_creative_commons_rules("BY-NC", "restricted", "Attribution NonCommercial"),
    *_build_creative_commons_rules("BY-ND", "restricted", "Attribution NoDerivatives"),
    *_build_creative_commons_rules("BY-SA", "copyleft", "Attribution ShareAlike"),
    *_build_creative_commons_rules("BY", "permissive", "Attribution"),
    Rule("CC0-1.0", "public_domain", "CommonsZero PublicDomain?"),
    Rule("Unlicense", "public_domain", "Unlicense PublicDomain?"),
    Rule("Public-Domain", "public_domain", "PublicDomain"),
    Rule("Proprietary", "proprietary", "Confidential"),
)
# Fallback used only when no other rule matches, since many open licences begin with this sentence.
ALL_RIGHTS_RESERVED_RULE = Rule("All-Rights-Reserved", "proprietary", "AllRights")
