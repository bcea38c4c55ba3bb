"""Compile multiple regular expressions into one minimal deterministic finite automaton (DFA) over bytes."""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from operator import or_
from re import _parser as syntax
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it is a safe delimiter between texts.
SEPARATOR = 0xFF
_LANE_BYTES = 256
_CATEGORIES = {
    syntax.CATEGORY_DIGIT: rb"\d",
    syntax.CATEGORY_NOT_DIGIT: rb"\D",
    syntax.CATEGORY_SPACE: rb"\s",
    syntax.CATEGORY_NOT_SPACE: rb"\S",
    syntax.CATEGORY_WORD: rb"\w",
    syntax.CATEGORY_NOT_WORD: rb"\W",
}


class Automaton(NamedTuple):
    """A DFA with start state 0. ``transitions`` is indexed by (state, byte class), ``accepts`` by (state, pattern)."""

    byte_classes: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each byte of ``data``.

        The input is split into vectorised lanes, each run speculatively from the start state. If the previous
        lane ended in a different state, the lane is rerun until both runs converge, usually within a few bytes.
        """
        classes = np.pad(self.byte_classes.take(data), (0, -len(data) % _LANE_BYTES))
        steps = np.ascontiguousarray(classes.reshape(-1, _LANE_BYTES).T)
        states = np.empty(steps.shape, self.transitions.dtype)
        state = entry_states = np.zeros(steps.shape[1], states.dtype)
        for step, symbols in enumerate(steps):
            state = states[step] = self.transitions.take(
                state * self.transitions.shape[1] + symbols
            )

        while len(lanes := np.flatnonzero(entry_states[1:] != states[-1, :-1]) + 1):
            state = entry_states[lanes] = states[-1, lanes - 1]
            for step, symbols in enumerate(steps):
                state = self.transitions[state, symbols[lanes]]
                differs = state != states[step, lanes]
                lanes, state = lanes[differs], state[differs]
                if not len(lanes):
                    break
                states[step, lanes] = state
        return states.T.ravel()[: len(data)]


class _PatternFragment(NamedTuple):
    """A subpattern: whether it matches the empty string, and bit sets of its first and last positions."""

    is_optional: bool = True
    first: int = 0
    last: int = 0


def _iter_set_bits(bit_set: int) -> Iterator[int]:
    while bit_set:
        yield (bit_set & -bit_set).bit_length() - 1
        bit_set &= bit_set - 1


def _byte_set(items: Iterable[tuple], flags: int) -> set[int]:
    """Return the set of bytes matched by a character class."""
    class_bytes, is_negated = bytearray(), False
    for opcode, value in items:
        if opcode is syntax.NEGATE:
            is_negated = True
        elif opcode is syntax.RANGE:
            class_bytes.extend(range(value[0], value[1] + 1))
        elif opcode is syntax.CATEGORY:
            class_bytes.extend(
                b"".join(re.findall(_CATEGORIES[value], bytes(range(256))))
            )
        else:
            class_bytes.append(value)
    matched = set(
        class_bytes + class_bytes.swapcase() if flags & re.IGNORECASE else class_bytes
    )
    return (set(range(256)) - matched if is_negated else matched) - {SEPARATOR}


class _GlushkovAutomaton:
    """A Glushkov NFA, with one state and one follow set per character position."""

    def __init__(self, backwards: bool) -> None:
        self.backwards = backwards
        # Position 0 is the start state shared by all patterns.
        self.byte_sets: list[set[int]] = [set()]
        self.follow = [0]

    def link(self, last: int, first: int) -> None:
        for position in _iter_set_bits(last):
            self.follow[position] |= first

    def then(self, head: _PatternFragment, tail: _PatternFragment) -> _PatternFragment:
        self.link(head.last, tail.first)
        first = head.first | (tail.first if head.is_optional else 0)
        last = tail.last | (head.last if tail.is_optional else 0)
        return _PatternFragment(head.is_optional and tail.is_optional, first, last)

    def sequence(self, nodes: Iterable[tuple], flags: int) -> _PatternFragment:
        fragments = [self.node(opcode, value, flags) for opcode, value in nodes]
        return reduce(
            self.then,
            reversed(fragments) if self.backwards else fragments,
            _PatternFragment(),
        )

    def character(self, items: Iterable[tuple], flags: int) -> _PatternFragment:
        position_bit = 1 << len(self.follow)
        self.byte_sets.append(_byte_set(items, flags))
        self.follow.append(0)
        return _PatternFragment(False, position_bit, position_bit)

    def repeat(
        self, min_count: int, max_count: int, nodes: Iterable[tuple], flags: int
    ) -> _PatternFragment:
        is_unbounded = max_count is syntax.MAXREPEAT
        copies = [
            self.sequence(nodes, flags)
            for _ in range(max(min_count, 1) if is_unbounded else max_count)
        ]
        if is_unbounded:
            self.link(copies[-1].last, copies[-1].first)
        copies[min_count:] = [
            copy._replace(is_optional=True) for copy in copies[min_count:]
        ]
        return reduce(self.then, copies, _PatternFragment())

    def node(self, opcode: int, value: object, flags: int) -> _PatternFragment:
        match opcode:
            case syntax.LITERAL:
                return self.character([(opcode, value)], flags)
            case syntax.NOT_LITERAL:
                return self.character(
                    [(syntax.NEGATE, None), (syntax.LITERAL, value)], flags
                )
            case syntax.ANY:
                return self.node(
                    syntax.NOT_LITERAL,
                    SEPARATOR if flags & re.DOTALL else ord("\n"),
                    flags,
                )
            case syntax.IN:
                return self.character(value, flags)
            case syntax.MAX_REPEAT:
                return self.repeat(*value, flags)
            case syntax.SUBPATTERN:
                _, added_flags, removed_flags, nodes = value
                return self.sequence(nodes, (flags | added_flags) & ~removed_flags)
            case syntax.BRANCH:
                branches = [self.sequence(nodes, flags) for nodes in value[1]]
                return _PatternFragment(
                    *(reduce(or_, field) for field in zip(*branches))
                )
        raise ValueError(f"An automaton cannot express {str(opcode).lower()}")


def _subset_construction(
    nfa: _GlushkovAutomaton, accept_masks: list[int], anchored: bool, max_states: int
) -> Automaton:
    masks_by_byte = [
        sum(
            1 << position
            for position, matched in enumerate(nfa.byte_sets)
            if byte in matched
        )
        for byte in range(256)
    ]
    classes = list(dict.fromkeys(masks_by_byte))
    subsets, state_ids, transitions = [1], {1: 0}, []
    for subset in subsets:
        follow_set = reduce(
            or_, (nfa.follow[position] for position in _iter_set_bits(subset)), 0
        )
        targets = [follow_set & mask | (not anchored) for mask in classes]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        if len(subsets) > max_states:
            raise ValueError(
                f"The patterns need more than {max_states} states; use fewer counted repeats"
            )
        transitions.append([state_ids[target] for target in targets])
    return Automaton(
        np.array([classes.index(mask) for mask in masks_by_byte], np.uint8),
        np.array(transitions, np.int32),
        np.array(
            [
                [subset & accept_mask != 0 for accept_mask in accept_masks]
                for subset in subsets
            ],
            bool,
        ),
    )


def _minimise_automaton(automaton: Automaton) -> Automaton:
    """Merge equivalent states using Moore's partition refinement algorithm."""

    def assign_group_ids(rows: np.ndarray) -> np.ndarray:
        group_ids: dict[bytes, int] = {}
        return np.array(
            [group_ids.setdefault(row.tobytes(), len(group_ids)) for row in rows],
            np.int32,
        )

    groups = assign_group_ids(automaton.accepts)
    while (
        refined := assign_group_ids(
            np.column_stack([groups, groups[automaton.transitions]])
        )
    ).max() > groups.max():
        groups = refined
    _, representatives = np.unique(groups, return_index=True)
    return Automaton(
        automaton.byte_classes,
        groups[automaton.transitions[representatives]],
        automaton.accepts[representatives],
    )


def compile_patterns(
    patterns: Sequence[str],
    anchored: bool = True,
    backwards: bool = False,
    max_states: int = 50_000,
) -> Automaton:
    """Compile ``patterns`` into one DFA that accepts pattern ``i`` immediately after reading a match for it.

    Unless ``anchored`` is set, a match may start anywhere. With ``backwards``, the DFA reads reversed text.
    Patterns match UTF-8 bytes, so character classes and case folding apply to ASCII only. Anchors, lookarounds,
    backreferences and lazy quantifiers raise ``ValueError``, as does exceeding ``max_states`` states.
    """
    nfa = _GlushkovAutomaton(backwards)
    accept_masks = []
    for pattern in patterns:
        tree = syntax.parse(pattern.encode())
        accept_masks.append(
            nfa.then(
                _PatternFragment(False, 1, 1), nfa.sequence(tree, tree.state.flags)
            ).last
        )
    return _minimise_automaton(
        _subset_construction(nfa, accept_masks, anchored, max_states)
    )
