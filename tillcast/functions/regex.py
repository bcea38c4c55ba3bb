"""Extract the literal substrings that a regex match must contain, using Python's regex parse tree."""

import re
from collections.abc import Iterable
from re import _parser

# Placeholder for arbitrary text in a template.
_WILDCARD = "\0"
# An element that would expand the template count beyond this limit is replaced with a wildcard.
_MAX_TEMPLATES = 256
MAX_LITERAL_LENGTH = 8


def pattern_error(pattern: str) -> str | None:
    """Return the compilation error message for an invalid regex, or None if it is valid."""
    try:
        re.compile(pattern)
    except (re.error, OverflowError, RecursionError) as error:
        return str(error)
    return None


def _element_templates(opcode: str, operand) -> set[str]:
    """Return the templates for one parse tree element. Unsupported elements become wildcards."""
    match opcode, operand:
        case "LITERAL", code_point:
            return {chr(code_point)}
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {""}
        case "IN", members if all(
            member_opcode.name == "LITERAL" for member_opcode, _ in members
        ):
            return {chr(code_point) for _, code_point in members}
        case "BRANCH", (_, branches):
            return set().union(*map(_sequence_templates, branches))
        case "SUBPATTERN", (_, 0, _, elements):
            return _sequence_templates(elements)
        case "MAX_REPEAT" | "MIN_REPEAT", (0, 1, elements):
            return {"", *_sequence_templates(elements)}
        case "MAX_REPEAT" | "MIN_REPEAT", (min_repeats, _, elements) if min_repeats:
            return {template + _WILDCARD for template in _sequence_templates(elements)}
    return {_WILDCARD}


def _sequence_templates(elements: Iterable[tuple]) -> set[str]:
    """Expand a sequence of elements into wildcard templates. Every match fits at least one template."""
    templates = {""}
    for opcode, operand in elements:
        alternatives = _element_templates(opcode.name, operand)
        suffixes = (
            alternatives
            if len(templates) * len(alternatives) <= _MAX_TEMPLATES
            else {_WILDCARD}
        )
        templates = {prefix + suffix for prefix in templates for suffix in suffixes}
    return templates


def required_literals(pattern: str) -> list[list[str]]:
    """Return groups of short literals such that every match contains all literals of at least one group.

    ``^WEB (JA|KB)\\d+-01`` yields ``["-01", "WEB JA"]`` and ``["-01", "WEB KB"]``. An alternative that
    requires no literal yields ``[""]``. An invalid pattern yields no groups.
    """
    if pattern_error(pattern):
        return []
    parsed = _parser.parse(pattern)
    size = MAX_LITERAL_LENGTH
    templates = (
        {_WILDCARD}
        if parsed.state.flags & re.IGNORECASE
        else _sequence_templates(parsed)
    )
    ngram_sets = (
        {
            part[i : i + size]
            for part in template.split(_WILDCARD)
            if part
            for i in range(max(len(part) - size, 0) + 1)
        }
        for template in templates
    )
    return sorted(sorted(literals) or [""] for literals in ngram_sets)
