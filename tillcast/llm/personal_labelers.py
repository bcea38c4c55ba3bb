"""PII candidate patterns and labeling functions. Each labeler votes 1 (PII), -1 (not PII) or 0 (abstain)."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers: common given names and surnames in English, German, French and Spanish, words indicating
# that a capitalised phrase is not a person, and titles and greetings that precede a name.
GIVEN_NAMES = """
    alice ana andrea andreas anna antonio barbara bob camille carlos carmen charles claire daniel david
    elizabeth emily emma hans helen isabel james jane javier jean jennifer john jose josé joseph juan
    julia karen klaus laura linda lisa louis lucia lukas manuel maria maría marie mark mary michael
    nicolas olivia patricia paul peter pierre richard robert sabine sarah sophie stefan susan thomas william
""".split()
SURNAMES = """
    anderson becker bernard brown davis doe dubois durand fernandez fernández fischer garcia garcía
    gonzalez gonzález hoffmann jackson johnson jones lee leroy lopez lópez martin martinez martínez meyer
    miller moore moreau müller perez pérez petit rodriguez rodríguez sanchez sánchez schmidt schneider
    smith taylor thompson wagner weber williams wilson
""".split()
NON_PERSON_WORDS = """
    agreement airport avenue bank center city college company corporation county foundation general
    hospital hotel inc institute island license ltd museum park policy public republic road school
    service software states street university version
""".split()
NAME_PREFIXES = """
    Call Contact Dear Dr Frau Hello Herr Hi Madame Miss Monsieur Mr Mrs Ms Prof Señor Señora
""".split()


class PiiKind(NamedTuple):
    """A PII entity type with its candidate regex, prior probability and optional format validator.

    ``must_contain`` is a prefilter: only texts containing it (by default, any digit) are searched.
    """

    name: str
    pattern: str
    prior: float
    is_valid: Callable[[Column], Column] | None = None
    must_contain: str | None = None


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    """Check for 12 to 19 digits with a valid Luhn checksum (every second digit from the right is doubled)."""

    def to_luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    digits = _extract_digits(value)
    checksum = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), to_luhn_term),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    """Validate the IBAN mod-97 checksum.

    With the first four characters moved to the end and letters mapped to 10-35, the remainder must be 1.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rearranged = F.regexp_replace(F.replace(value, F.lit(" ")), "^(....)(.*)", "$2$1")
    return F.aggregate(F.split(rearranged, ""), F.lit(0), update_remainder) == 1


def _is_valid_national_id(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000")


_MAILBOX = "[A-Za-z0-9._%+-]"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear on
# long runs of letters or digits and prevent stack overflows in the regex engine.
_EMAIL = rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_NAME = (
    r"(?=\p{Lu})(?<![\p{L}\p{N}])"
    rf"(?!(?:{'|'.join(NAME_PREFIXES)}) ){_CAPITALISED}(?: {_CAPITALISED}){{1,2}}"
)
_STREET = (
    rf"[0-9]{{1,5}} (?:{_CAPITALISED} ){{1,3}}(?:Street|St|Avenue|Ave|Road|Rd|Lane)\b"
)


def _with_digit_boundaries(pattern: str) -> str:
    return f"(?<![0-9])(?:{pattern})(?![0-9])"


BASE_KINDS = (
    PiiKind("email", _EMAIL, 0.8, must_contain="@"),
    PiiKind(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.5, _is_ipv4_address
    ),
    PiiKind("card", r"[0-9](?:[\x20-]?[0-9])++", 0.5, _is_card),
    PiiKind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, _is_phone),
)
EXTENDED_KINDS = (
    PiiKind("account", _with_digit_boundaries(r"\d{4}(?:[ -]\d{4}){3}|\d{12,19}"), 0.2),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        0.2,
        _is_iban,
    ),
    PiiKind(
        "national_id",
        _with_digit_boundaries(r"\d{3}-\d{2}-\d{4}"),
        0.2,
        _is_valid_national_id,
    ),
    PiiKind(
        "local_phone",
        _with_digit_boundaries(r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"),
        0.15,
    ),
    PiiKind(
        "birth_date",
        _with_digit_boundaries(r"\d{1,2}[./]\d{1,2}[./]\d{4}|\d{4}-\d{2}-\d{2}"),
        0.25,
    ),
    PiiKind("street", _with_digit_boundaries(_STREET), 0.4),
    PiiKind("name", _NAME, 0.25, must_contain=" "),
)
KINDS = (*BASE_KINDS, *EXTENDED_KINDS)


def _build_keyword_pattern(words: list[str] | str) -> str:
    keywords = words.split() if isinstance(words, str) else words
    return rf"(?iu)(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})"


def _make_pattern_labeler(
    vote: int, field: str, patterns: Mapping[str, str]
) -> Callable[[Column], Column]:
    """Build a labeler that returns ``vote`` if ``field`` matches the pattern for the span's kind.

    Each key in ``patterns`` is a space-separated list of kinds.
    """

    def labeler(span: Column) -> Column:
        matches = [
            F.when(span.kind.isin(kinds.split()), span[field].rlike(pattern))
            for kinds, pattern in patterns.items()
        ]
        return F.when(F.coalesce(*matches), vote).otherwise(0)

    return labeler


def _make_gazetteer_labeler(
    vote: int, gazetteer: list[str]
) -> Callable[[Column], Column]:
    """Build a labeler that returns ``vote`` if a name or email local part contains a gazetteer word."""

    def labeler(span: Column) -> Column:
        tokens = F.split(F.lower(F.substring_index(span.value, "@", 1)), "[^\\p{L}]+")
        in_gazetteer = F.arrays_overlap(
            tokens, F.split(F.lit(" ".join(gazetteer)), " ")
        )
        return F.when(span.kind.isin("name", "email") & in_gazetteer, vote).otherwise(0)

    return labeler


_NAME_CONTEXT_WORDS = [
    *NAME_PREFIXES,
    "name is",
    "name",
    "patient",
    "regards",
    "signed",
]
_NUMERIC_KINDS = "ip card phone account iban national_id local_phone street"


def _vote_on_token_boundary(span: Column) -> Column:
    """Vote -1 for a span inside a longer token, 1 for a standalone numeric span, and otherwise abstain."""
    starts_mid_token = span.before.rlike(r"[\p{L}\p{N}_/]\z|[0-9][.-]\z")
    ends_mid_token = span.after.rlike(r"^[\p{L}\p{N}_/]|^[.-][0-9]")
    return F.when(starts_mid_token | ends_mid_token, -1).otherwise(
        span.kind.isin(_NUMERIC_KINDS.split()).cast("int")
    )


LABELERS: dict[str, Callable[[Column], Column]] = {
    # Regular expressions and check digits.
    "format_check": lambda span: F.coalesce(
        2 * span.is_valid.cast("int") - 1, F.lit(0)
    ),
    "usual_layout": _make_pattern_labeler(
        1,
        "value",
        {
            "email": r"\.[A-Za-z]{2,}$",
            "ip": r"^(?:[1-9][0-9]{1,2})(?:\.(?:0|[1-9][0-9]{0,2})){3}$",
            "card account": r"^(?:[0-9]{4}[\x20-]?){4}$",
            "phone local_phone": r"[0-9]{3}-[0-9]{4}$|^\+[0-9]{1,3}\x20",
        },
    ),
    "placeholder": _make_pattern_labeler(
        -1,
        "value",
        {
            _NUMERIC_KINDS: r"^[^0-9]*+([0-9])(?:\1|[^0-9])*+$|1234567",
            "name": r"(?<!\S)(\S++) \1(?!\S)",
        },
    ),
    # Gazetteers.
    "given_name": _make_gazetteer_labeler(1, GIVEN_NAMES),
    "surname": _make_gazetteer_labeler(1, SURNAMES),
    "impersonal_word": _make_gazetteer_labeler(-1, NON_PERSON_WORDS),
    "known_issuer": _make_pattern_labeler(
        1,
        "value",
        {
            "email": r"(?i)@(?:gmail|gmx|hotmail|icloud|mail|outlook|proton|yahoo)",
            "card account": r"^(?:3[47]|4|5[1-5]|6011|65)",
            "phone": r"^\+(?:1|3[1-9]|4[1-9]|5[25]|61|8[16]|91)",
        },
    ),
    "shared_address": _make_pattern_labeler(
        -1,
        "value",
        {
            "email": r"(?i)^(?:admin|info|no-?reply|sales|support)@",
            "ip": r"^(?:0|10|127|192\.168|255)\.",
        },
    ),
    # Context.
    "cue": _make_pattern_labeler(
        1,
        "before",
        {
            "email": _build_keyword_pattern(
                "contact correo courriel e-?mail from write"
            ),
            "ip": _build_keyword_pattern("address client host ip logged"),
            "card account iban": _build_keyword_pattern(
                "account card carte compte cuenta iban konto mastercard pay visa"
            ),
            "phone local_phone": _build_keyword_pattern(
                "call cell fax mobile phone tel telefon teléfono téléphone"
            ),
            "national_id": _build_keyword_pattern("security ssn taxpayer"),
            "birth_date": _build_keyword_pattern(
                "birth birthday born dob geboren nacid[ao] née?"
            ),
            "street": _build_keyword_pattern("address deliver lives? resides?"),
            "name": _build_keyword_pattern(_NAME_CONTEXT_WORDS) + r"[\s.,:]*$",
        },
    ),
    "counter_cue": _make_pattern_labeler(
        -1,
        "before",
        {
            _NUMERIC_KINDS: _build_keyword_pattern(
                "build invoice isbn order section serial sku version"
            )
            + r"[^0-9]{0,12}$"
        },
    ),
    "stands_alone": _vote_on_token_boundary,
}
