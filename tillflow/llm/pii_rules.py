"""PII detection rules: patterns that generate candidate spans, and labelers that vote on them.

Each candidate has a `kind`, the matched `value`, and the context `before` and `after` it.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "name", "address")
BASE_PII_KINDS = PII_KINDS[:4]


class CandidatePattern(NamedTuple):
    """A regex for one PII kind. Well-formed matches of a `base` pattern are always accepted.

    `hint` is a much cheaper prefilter regex: every match of `pattern` contains a match of `hint`.
    """

    kind: str
    base: bool
    hint: str
    pattern: str


# Possessive quantifiers and lookbehinds keep matching linear and stack depth constant on any text.
_MAILBOX = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_HOST = r"[A-Za-z0-9-]++"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_OBFUSCATED_HOST = rf" ?[(\[]at[)\]] ?{_HOST}(?:(?:\.| ?[(\[]dot[)\]] ?){_HOST})++"
_DIGIT = "[0-9]"
CANDIDATE_PATTERNS = (
    CandidatePattern("email", True, "@", rf"{_MAILBOX}@{_HOST}(?:\.{_HOST})++"),
    CandidatePattern("ip", True, _DIGIT, r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    CandidatePattern("card", True, _DIGIT, r"[0-9](?:[ -]?[0-9])++"),
    CandidatePattern("phone", True, _DIGIT, r"\+[0-9][ ().0-9-]+[0-9]"),
    CandidatePattern("email", False, r"at[)\]]", _MAILBOX + _OBFUSCATED_HOST),
    CandidatePattern(
        "phone", False, _DIGIT, r"(?:\([0-9]{3}\) ?|[0-9]{3}[-.])[0-9]{3}[-.][0-9]{4}"
    ),
    CandidatePattern("national_id", False, _DIGIT, r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
    CandidatePattern(
        "name", False, " ", rf"{_CAPITALISED} (?<!Dear |Mr |Mrs |Ms |Dr ){_CAPITALISED}"
    ),
    CandidatePattern(
        "address", False, _DIGIT, rf"[0-9]{{1,5}}+(?: {_CAPITALISED}){{2,3}}"
    ),
)

_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Gazetteers: common names and words in lower case, and card number prefixes of the major issuers.
_GIVEN_NAMES = (
    """ana anna carlos carmen david elizabeth emma hans james jane jean jennifer john
    josé juan julia laura linda lucas maria marie mary michael paul peter pierre robert sarah sophie
    thomas ursula william""".split()
)
_FAMILY_NAMES = (
    """bernard brown davis dubois fernández fischer garcia garcía gonzález johnson jones
    lópez martin martínez meyer miller moreau müller petit rodríguez schmidt schneider smith taylor
    weber williams wilson""".split()
)
_STREET_TYPES = "avenue boulevard court drive lane place road square street way".split()
_TOP_LEVEL_DOMAINS = "com de edu es fr gov io net org uk".split()
_CARD_ISSUERS = r"\A(?:3[47]|4|5[1-5]|6)"
_ROLE_MAILBOXES = (
    "admin contact help info noreply office sales support webmaster".split()
)
_COMMON_WORDS = (
    """a all and das de der die el for general in la le les license los new of public
    rights the to un und united""".split()
)

# Context keywords that indicate each PII kind, and keywords that indicate non-personal numbers.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|write|contact|reach",
    "ip": "ip|client|host|login",
    "card": "card|visa|mastercard|amex|credit|debit",
    "phone": "phone|tel|call|mobile|fax|reach",
    "national_id": "ssn|social security|taxpayer",
    "name": "mrs?|ms|dr|dear|name|signed|herr|frau|mme|señora?",
    "address": "address|lives?|ship|deliver",
}
_NON_PII_KEYWORDS = "version|release|order|invoice|serial|isbn|sku|part|tracking"


def is_well_formed() -> Column:
    """Return whether the value passes validation for its kind, or null if the kind has no check."""
    value = F.col("value")
    digits = F.regexp_replace("value", "[^0-9]", "")
    return _select_by_kind(
        {
            "email": F.lit(True),
            "ip": value.rlike(rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"),
            "card": F.when(
                F.length(digits).between(16, 19), _passes_luhn(digits)
            ).otherwise(False),
            "phone": F.length(digits).between(8, 15),
            "national_id": ~value.rlike(r"\A(?:000|666|9)|-00-|0000\z"),
        }
    )


def labeler_votes() -> dict[str, Column]:
    """Return each labeler's vote on a candidate: 1 for PII, -1 for not PII, or 0 to abstain."""
    value = F.col("value")
    before = F.col("before")
    after = F.col("after")
    first_word, last_word = (
        F.lower(F.regexp_extract(value, p, 1)) for p in (r"\A(\p{L}+)", r" (\p{L}+)\z")
    )
    domain = F.lower(F.regexp_extract(value, r"[. )\]]([A-Za-z]+)\z", 1))
    known_prefix = {
        "name": first_word.isin(_GIVEN_NAMES),
        "card": value.rlike(_CARD_ISSUERS),
    }
    known_suffix = {
        "name": last_word.isin(_FAMILY_NAMES),
        "address": last_word.isin(_STREET_TYPES),
        "email": domain.isin(_TOP_LEVEL_DOMAINS),
    }
    known_non_pii = {
        "name": first_word.isin(_COMMON_WORDS)
        | last_word.isin(_COMMON_WORDS + _STREET_TYPES),
        "email": first_word.isin(_ROLE_MAILBOXES),
        "ip": value.rlike(r"\A(?:0|10|127|255|192\.168)\."),
    }
    is_embedded = before.rlike(r"[\p{L}\p{N}_/-]\z") | after.rlike(
        r"\A[./-]?[\p{L}\p{N}_]"
    )
    has_contact_nearby = F.concat_ws(" ", before, after).rlike(
        r"\w@\w|\+[0-9]|[0-9]\.[0-9]+\.[0-9]"
    )
    return {
        "regex_form": _vote(is_well_formed()) - _vote(~is_well_formed()),
        "regex_embedded": -_vote(is_embedded),
        "gazetteer_start": _vote(_select_by_kind(known_prefix)),
        "gazetteer_end": _vote(_select_by_kind(known_suffix)),
        "gazetteer_impersonal": -_vote(_select_by_kind(known_non_pii)),
        "context_cue": _vote(
            _select_by_kind(
                {
                    kind: _preceded_by_keyword(keywords)
                    for kind, keywords in _CONTEXT_KEYWORDS.items()
                }
            )
        ),
        "context_other_number": -_vote(_preceded_by_keyword(_NON_PII_KEYWORDS)),
        "context_contact_nearby": _vote(has_contact_nearby),
    }


def shape_features() -> dict[str, Column]:
    """Return the binary candidate features that the classifier uses alongside the votes."""
    return {
        **{f"is_{kind}": _vote(F.col("kind") == kind) for kind in PII_KINDS},
        "grouped_digits": _vote(F.col("value").rlike(r"[0-9][ )-]+[0-9]")),
        "long": _vote(F.length("value") >= 16),
        "opens_sentence": _vote(F.col("before").rlike(r"(?:\A|\n|[.!?] )\z")),
    }


def _vote(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def _select_by_kind(rules: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("kind") == kind, rule) for kind, rule in rules.items())
    )


def _preceded_by_keyword(keywords: str) -> Column:
    """Return whether any of `keywords` appears in the three words preceding the value."""
    return F.col("before").rlike(rf"(?iU)\b(?:{keywords})\b(?:\W++\w++){{0,2}}\W*+\z")


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(character: Column, index: Column) -> Column:
        digit = character.cast("int")
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, digit * 2)
            .otherwise(digit * 2 - 9)
        )

    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
