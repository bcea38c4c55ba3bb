"""Find and redact secrets using a single deterministic finite automaton (DFA) for all rules.

One reverse pass over the bytes marks the start offset of every match, at a cost independent of the
number of rules. A second DFA then scans forward from those offsets to find where each match ends.
No shuffle is required.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tillcast.llm.automaton import SEPARATOR, Automaton, compile_patterns
from tillcast.llm.texts import sizes_to_bounds, map_text_chunks, to_utf8_bytes

_CHUNK_BYTES = 1 << 20
_SPANS_SCHEMA = "array<struct<kind string, start long, end long>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Rule(NamedTuple):
    """A rule matching ``lead`` followed by ``secret``. Secrets shorter than ``min_bytes`` are ignored."""

    kind: str
    secret: str
    min_bytes: int = 1
    lead: str = ""


BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        12,
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# The published prefixes and formats of common credentials.
CREDENTIAL_RULES = (
    Rule("github", r"(gh[opsur]|github_pat)_[A-Za-z0-9_]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9_-]+", 24),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9_]+", 24),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("bearer", r"[A-Za-z0-9+/_.=-]+", 24, lead=r"Bearer\x20+"),
    Rule("url_login", r"[^\s/:@]+:[^\s/@]+@", 8, lead="://"),
    Rule("private_key", r"[A-Za-z0-9+/=\r\n]+", 40, lead=r"PRIVATE KEY-----\r?\n"),
)


class _Match(NamedTuple):
    """A match's byte offsets within its text. Matches sort by start offset, then by rule index."""

    start: int
    rule: int
    secret_start: int
    end: int


@dataclass(frozen=True)
class SecretScanner:
    """Builds column expressions that detect and redact secrets. Create one with ``compile_rules``.

    Each rule selects its non-overlapping leftmost-longest matches, then drops those that are too short.
    Matches from different rules may overlap. Rows are scanned independently and in full, so duplicate
    rows produce identical results, other columns are ignored, and empty input produces empty output.
    """

    rules: tuple[Rule, ...]
    finder: Automaton
    reader: Automaton

    def spans(self, text: Column | str) -> Column:
        """Return an array of (``kind``, ``start``, ``end``) structs, sorted by start and then rule order.

        Offsets are zero-based code points and the end is exclusive. Null or empty text has no spans.
        """
        return map_text_chunks(self._spans, _SPANS_SCHEMA, text, _CHUNK_BYTES)

    def redacted(self, text: Column | str, placeholder: str = "[SECRET]") -> Column:
        """Replace each secret with ``placeholder``, merging overlapping secrets. Nulls are preserved.

        Digit-only matches, such as order numbers or the digits of pi, are treated as numbers and kept.
        """
        return map_text_chunks(
            lambda texts: self._redacted(texts, placeholder.encode()),
            "string",
            text,
            _CHUNK_BYTES,
        )

    def _read(self, data: bytes, start: int, rule_idx: int) -> tuple[int, int]:
        """Return the secret's start and end offsets for the rule's longest match at ``start``."""
        byte_classes, transitions, accepts = self.reader
        dead_state = transitions[0, byte_classes[SEPARATOR]]
        state = 0
        lead_end = start
        secret_span = (start, start)
        for position in range(start, len(data)):
            state = transitions[state, byte_classes[data[position]]]
            if state == dead_state:
                break
            if accepts[state, rule_idx]:
                secret_span = lead_end, position + 1
            if accepts[state, len(self.rules) + rule_idx]:
                lead_end = position + 1
        return secret_span

    def _scan(self, texts: list[bytes]) -> list[list[_Match]]:
        data = bytes([SEPARATOR]).join([*texts, b""])
        bounds = sizes_to_bounds([len(text) + 1 for text in texts])
        states = self.finder.run(np.frombuffer(data, np.uint8)[::-1])[::-1]
        hits = np.flatnonzero(self.finder.accepts.any(axis=1).take(states))
        matches: list[list[_Match]] = [[] for _ in texts]
        for rule_idx, rule in enumerate(self.rules):
            starts = hits[self.finder.accepts[states[hits], rule_idx]]
            end = 0
            while (next_idx := starts.searchsorted(end)) < len(starts):
                start = int(starts[next_idx])
                secret_start, end = self._read(data, start, rule_idx)
                if end - secret_start >= rule.min_bytes:
                    row = bounds.searchsorted(start, "right") - 1
                    offset = int(bounds[row])
                    matches[row].append(
                        _Match(
                            start - offset,
                            rule_idx,
                            secret_start - offset,
                            end - offset,
                        )
                    )
        return [sorted(row_matches) for row_matches in matches]

    def _spans(self, texts: pa.Array) -> pa.Array:
        def to_code_point_spans(
            text: bytes, matches: list[_Match]
        ) -> Iterator[tuple[str, int, int]]:
            continuations = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
            for match in matches:
                start, end = (
                    offset - continuations.searchsorted(offset)
                    for offset in (match.start, match.end)
                )
                yield self.rules[match.rule].kind, start, end

        encoded = to_utf8_bytes(texts)
        results = zip(encoded, self._scan(encoded))
        return pa.array(
            [
                matches and list(to_code_point_spans(text, matches))
                for text, matches in results
            ],
            _SPANS_ARROW_TYPE,
        )

    def _redacted(self, texts: pa.Array, placeholder: bytes) -> pa.Array:
        def split_on_secrets(text: bytes, matches: list[_Match]) -> Iterator[bytes]:
            cursor = 0
            secrets = (
                match
                for match in matches
                if not text[match.start : match.end].isdigit()
            )
            for start, end in sorted(
                (match.secret_start, match.end) for match in secrets
            ):
                if start >= cursor:
                    yield text[cursor:start]
                cursor = max(cursor, end)
            yield text[cursor:]

        encoded = to_utf8_bytes(texts)
        redacted = [
            placeholder.join(split_on_secrets(*result))
            for result in zip(encoded, self._scan(encoded))
        ]
        is_null = texts.is_null().to_numpy(zero_copy_only=False)
        return pa.array(redacted, pa.binary(), mask=is_null).view(pa.string())


def compile_rules(
    rules: Sequence[Rule] = (*BASE_RULES, *CREDENTIAL_RULES)
) -> SecretScanner:
    """Compile ``rules`` into a scanner. Raise ``ValueError`` if any rule matches the empty string."""
    patterns = [f"(?:{rule.lead})(?:{rule.secret})" for rule in rules]
    finder = compile_patterns(patterns, anchored=False, backwards=True)
    if finder.accepts[0].any():
        raise ValueError("A rule matches the empty text")
    return SecretScanner(
        tuple(rules),
        finder,
        compile_patterns([*patterns, *(rule.lead for rule in rules)]),
    )
