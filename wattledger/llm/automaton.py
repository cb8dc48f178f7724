"""Compile multiple regular expressions into one minimal deterministic finite automaton (DFA) over bytes.

Patterns must be ASCII and may use literals, character classes, groups, alternation, greedy quantifiers
and ``(?i)``. Anchors, lookarounds, lazy quantifiers and backreferences are rejected.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from re import _parser as syntax
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it safely delimits concatenated texts.
SEPARATOR = 0xFF

MAX_PATTERNS = 63
MAX_STATES = 50_000

_LANE_BYTES = 500
_TEXT_BYTES = frozenset(range(SEPARATOR))
_CATEGORIES = {
    syntax.CATEGORY_DIGIT: string.digits,
    syntax.CATEGORY_SPACE: string.whitespace,
    syntax.CATEGORY_WORD: string.ascii_letters + string.digits + "_",
}


@dataclass(frozen=True, eq=False)
class Automaton:
    """A byte-level DFA with start state 0.

    ``transitions[state, byte]`` is the next state. Bit i of ``accepts[state]`` is set if the state accepts pattern i.
    """

    transitions: np.ndarray
    accepts: np.ndarray

    @cached_property
    def _rows(self) -> list[list[int]]:
        return self.transitions.tolist()

    def states_after(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each input byte.

        The input is split into vectorized lanes, each run speculatively from state 0. The start of each lane
        is then rescanned from its actual state until the two runs converge, typically within about one word.
        """
        lanes = (
            np.pad(data, (0, -len(data) % _LANE_BYTES))
            .reshape(-1, _LANE_BYTES)
            .T.copy()
        )
        speculative_states = np.empty(lanes.shape, np.int32)
        lane_states = np.zeros(lanes.shape[1], np.int32)
        table = self.transitions.ravel()
        for step, next_bytes in enumerate(lanes):
            lane_states = speculative_states[step] = table.take(
                (lane_states << 8) | next_bytes
            )
        states = speculative_states.T.ravel()[: len(data)]

        states_view = memoryview(states)
        text = data.tobytes()
        transitions = self._rows
        for lane_start in range(_LANE_BYTES, len(text), _LANE_BYTES):
            state = states_view[lane_start - 1]
            for position in range(lane_start, min(lane_start + _LANE_BYTES, len(text))):
                state = transitions[state][text[position]]
                if state == states_view[position]:
                    break
                states_view[position] = state
        return states

    def match_ends(self, text: bytes, start: int) -> Iterator[int]:
        """Yield the exclusive end offset of every match that begins at ``start``, shortest first."""
        state, transitions, is_accepting, is_dead = 0, self._rows, *self._outlook
        for position in range(start, len(text) + 1):
            if is_accepting[state]:
                yield position
            if is_dead[state] or position == len(text):
                return
            state = transitions[state][text[position]]

    @cached_property
    def _outlook(self) -> tuple[list[bool], list[bool]]:
        is_sink = (self.transitions == np.arange(len(self.accepts))[:, None]).all(
            axis=1
        )
        return (self.accepts != 0).tolist(), (is_sink & (self.accepts == 0)).tolist()


def compile_anchored(pattern: str) -> Automaton:
    """Compile a DFA that accepts exactly when the bytes consumed so far fully match the pattern."""
    return _minimise(*_subset_construction(_GlushkovNFA([pattern], searching=False)))


def compile_match_starts(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that scans text in reverse and accepts a pattern wherever one of its matches starts."""
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"One automaton takes at most {MAX_PATTERNS} patterns.")
    return _minimise(*_subset_construction(_GlushkovNFA(patterns, searching=True)))


class _PatternFragment(NamedTuple):
    """A subexpression: whether it matches the empty string, and bitsets of its possible first and last positions."""

    optional: bool = True
    first: int = 0
    last: int = 0


class _GlushkovNFA:
    """A Glushkov NFA with start state 0 and one state per byte class occurrence in the patterns."""

    def __init__(self, patterns: Sequence[str], searching: bool):
        self.backwards = searching
        self.matched_bytes = [frozenset(range(256) if searching else ())]
        self.followers = [1]
        self.finals = []
        for pattern in patterns:
            parsed = syntax.parse(pattern.encode("ascii"))
            root = self._sequence(parsed, parsed.state.flags)
            self.followers[0] |= root.first
            self.finals.append(root.last | root.optional)

    def _sequence(self, items, flags: int) -> _PatternFragment:
        fragments = [self._item(opcode, value, flags) for opcode, value in items]
        return reduce(
            self._then,
            reversed(fragments) if self.backwards else fragments,
            _PatternFragment(),
        )

    def _item(self, opcode, value, flags: int) -> _PatternFragment:
        if opcode is syntax.SUBPATTERN:
            _, add_flags, del_flags, items = value
            return self._sequence(items, (flags | add_flags) & ~del_flags)
        if opcode is syntax.BRANCH:
            branches = (self._sequence(items, flags) for items in value[1])
            return reduce(
                lambda a, b: _PatternFragment(
                    a.optional or b.optional, a.first | b.first, a.last | b.last
                ),
                branches,
            )
        if opcode is syntax.MAX_REPEAT:
            return self._repeat(*value, flags)
        self.matched_bytes.append(_byte_class(opcode, value, flags))
        self.followers.append(0)
        position_mask = 1 << (len(self.followers) - 1)
        return _PatternFragment(False, position_mask, position_mask)

    def _repeat(
        self, min_count: int, max_count: int, items, flags: int
    ) -> _PatternFragment:
        is_unbounded = max_count is syntax.MAXREPEAT
        copies = [
            self._sequence(items, flags)
            for _ in range(max(min_count, 1) if is_unbounded else max_count)
        ]
        if is_unbounded:
            self._then(copies[-1], copies[-1])
        copies[min_count:] = [
            copy._replace(optional=True) for copy in copies[min_count:]
        ]
        return reduce(self._then, copies, _PatternFragment())

    def _then(self, head: _PatternFragment, tail: _PatternFragment) -> _PatternFragment:
        for position in _iter_set_bits(head.last):
            self.followers[position] |= tail.first
        return _PatternFragment(
            head.optional and tail.optional,
            head.first | (tail.first if head.optional else 0),
            tail.last | (head.last if tail.optional else 0),
        )


def _byte_class(opcode, value, flags: int) -> frozenset[int]:
    if opcode is syntax.ANY:
        return _TEXT_BYTES if flags & re.DOTALL else _TEXT_BYTES - {ord("\n")}
    if opcode is syntax.NOT_LITERAL:
        return _TEXT_BYTES - _byte_class(syntax.LITERAL, value, flags)
    if opcode is syntax.IN:
        byte_set = frozenset().union(
            *(
                _byte_class(*item, flags)
                for item in value
                if item[0] is not syntax.NEGATE
            )
        )
        return _TEXT_BYTES - byte_set if value[0][0] is syntax.NEGATE else byte_set
    if opcode is syntax.LITERAL:
        members = bytes([value])
    elif opcode is syntax.RANGE:
        members = bytes(range(value[0], value[1] + 1))
    elif opcode is syntax.CATEGORY and value in _CATEGORIES:
        members = _CATEGORIES[value].encode()
    else:
        raise ValueError(
            f"A pattern uses {opcode} ({value}), which the automaton does not support."
        )
    return _TEXT_BYTES.intersection(
        members + members.swapcase() if flags & re.IGNORECASE else members
    )


def _iter_set_bits(bitset: int) -> Iterator[int]:
    while bitset:
        yield (highest_bit := bitset.bit_length() - 1)
        bitset ^= 1 << highest_bit


def _subset_construction(nfa: _GlushkovNFA) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Convert an NFA to a DFA.

    Return the transitions by byte equivalence class, each state's accepted-pattern mask, and each byte's class.
    """
    byte_masks = [
        sum(
            1 << position
            for position, byte_set in enumerate(nfa.matched_bytes)
            if byte in byte_set
        )
        for byte in range(256)
    ]
    class_masks = list(dict.fromkeys(byte_masks))
    subsets, state_ids, transitions = [1], {1: 0}, []
    for subset in subsets:
        reachable = reduce(
            int.__or__,
            (nfa.followers[position] for position in _iter_set_bits(subset)),
            0,
        )
        targets = [reachable & mask for mask in class_masks]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"The patterns need over {MAX_STATES} states; use fewer counted repeats."
            )
        transitions.append([state_ids[target] for target in targets])
    accepts = [
        sum(1 << i for i, final_mask in enumerate(nfa.finals) if subset & final_mask)
        for subset in subsets
    ]
    return (
        np.array(transitions),
        np.array(accepts),
        [class_masks.index(mask) for mask in byte_masks],
    )


def _minimise(
    transitions: np.ndarray, accepts: np.ndarray, byte_classes: list[int]
) -> Automaton:
    """Minimise a DFA with Moore's algorithm: split groups until all states in each transition to the same groups."""
    groups, n_groups = accepts, 0
    while True:
        group_ids: dict[bytes, int] = {}
        signatures = np.column_stack([groups, groups[transitions]])
        groups = np.array(
            [
                group_ids.setdefault(signature.tobytes(), len(group_ids))
                for signature in signatures
            ]
        )
        if len(group_ids) == n_groups:
            break
        n_groups = len(group_ids)
    _, representatives = np.unique(groups, return_index=True)
    return Automaton(
        np.ascontiguousarray(
            groups[transitions[representatives]][:, byte_classes], np.int32
        ),
        accepts[representatives],
    )
