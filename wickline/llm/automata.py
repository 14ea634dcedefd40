"""Byte-level deterministic finite automata (DFAs) that match multiple regular expressions at once.

Supported syntax: ASCII literals and character classes, groups, alternation, greedy quantifiers and ``(?i)``.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from re import _parser as syntax

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it is a safe delimiter between texts.
SEPARATOR = b"\xff"
MAX_PATTERNS = 63

_LANES = 4096
_MIN_LANE_BYTES = 64


@dataclass(frozen=True)
class Automaton:
    """A DFA that starts in state 0.

    ``transitions[state, byte]`` is the next state. Bit i of ``accepts[state]`` is set if pattern i has matched.
    """

    transitions: np.ndarray
    accepts: np.ndarray

    def states_after(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into vectorised lanes, each run speculatively from state 0. Each lane is then rerun from
        the previous lane's final state until the two runs converge, which typically takes a few bytes.
        """
        lane_length = max(_MIN_LANE_BYTES, -(-len(data) // _LANES))
        lane_bytes = (
            np.pad(data, (0, -len(data) % lane_length))
            .reshape(-1, lane_length)
            .T.copy()
        )
        flat_transitions = self.transitions.ravel().astype(np.int32) << 8
        states = np.empty(lane_bytes.shape, np.int32)
        start_states = state = np.zeros(lane_bytes.shape[1], np.int32)
        for step in range(lane_length):
            state = states[step] = flat_transitions.take(state + lane_bytes[step])
        while len(
            stale_lanes := np.flatnonzero(start_states[1:] != states[-1, :-1]) + 1
        ):
            state = start_states[stale_lanes] = states[-1, stale_lanes - 1]
            for step in range(lane_length):
                state = flat_transitions[state + lane_bytes[step, stale_lanes]]
                differs = state != states[step, stale_lanes]
                stale_lanes = stale_lanes[differs]
                state = state[differs]
                if not len(stale_lanes):
                    break
                states[step, stale_lanes] = state
        return (states >> 8).astype(self.transitions.dtype).T.ravel()[: len(data)]

    def longest_match(self, data: bytes, start: int) -> tuple[int, int]:
        """Return the end of pattern 0's longest match at ``start``, and a bitmask of patterns matching that span."""
        dead_state = self.transitions.item(0, SEPARATOR[0])
        state, end, match_mask = 0, start, 0
        for position in range(start, len(data)):
            state = self.transitions.item(state, data[position])
            if state == dead_state:
                break
            if self.accepts.item(state) & 1:
                end = position + 1
                match_mask = self.accepts.item(state)
        return end, match_mask


def compile_automaton(
    patterns: Sequence[str], *, search_backwards: bool = False
) -> Automaton:
    """Compile a minimal DFA that reports which patterns fully match the input consumed so far.

    With ``search_backwards``, the DFA takes the text in reverse and reports which patterns have a match starting
    at the current byte.
    """
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"an automaton takes at most {MAX_PATTERNS} patterns")
    nfa = _PositionNFA(search_backwards)
    final_masks = [nfa.add_pattern(pattern) for pattern in patterns]
    byte_classes = list(dict.fromkeys(nfa.reading))
    subsets, transitions = _subset_construction(nfa, byte_classes)
    accepts = np.array(
        [
            sum(1 << i for i, mask in enumerate(final_masks) if subset & mask)
            for subset in subsets
        ]
    )
    transitions, accepts = _minimise(transitions, accepts)
    byte_transitions = transitions[
        :, [byte_classes.index(byte_class) for byte_class in nfa.reading]
    ]
    return Automaton(
        np.ascontiguousarray(byte_transitions, np.min_scalar_type(len(accepts))),
        accepts,
    )


@dataclass(frozen=True)
class _Subexpression:
    """The first and last position sets of a subexpression, and whether it matches the empty string."""

    first: int = 0
    last: int = 0
    optional: bool = True


class _PositionNFA:
    """A Glushkov NFA, with one state per character position in the patterns and 0 as the start state.

    Position sets are stored as integer bitmasks.
    """

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.followers = [0]
        self.reading = [0] * 256
        self._ignore_case = False

    def add_pattern(self, pattern: str) -> int:
        """Add a pattern and return the bitmask of its accepting positions."""
        parsed = syntax.parse(pattern.encode("ascii"))
        self._ignore_case = bool(parsed.state.flags & re.IGNORECASE)
        expr = self._sequence(parsed)
        if expr.optional:
            raise ValueError(f"the pattern matches the empty text: {pattern}")
        self.followers[0] |= expr.first
        return expr.last

    def _sequence(self, items: Sequence) -> _Subexpression:
        expr = _Subexpression()
        for opcode, value in reversed(items) if self.backwards else items:
            expr = self._then(expr, self._item(opcode, value))
        return expr

    def _then(self, left: _Subexpression, right: _Subexpression) -> _Subexpression:
        for position in _set_bit_indices(left.last):
            self.followers[position] |= right.first
        first = left.first | (right.first if left.optional else 0)
        last = right.last | (left.last if right.optional else 0)
        return _Subexpression(first, last, left.optional and right.optional)

    def _item(self, opcode, value) -> _Subexpression:
        if opcode is syntax.SUBPATTERN and not any(value[1:3]):
            return self._sequence(value[3])
        if opcode is syntax.BRANCH:
            branches = [self._sequence(branch) for branch in value[1]]
            return _Subexpression(
                sum(b.first for b in branches),
                sum(b.last for b in branches),
                any(b.optional for b in branches),
            )
        if opcode is syntax.MAX_REPEAT:
            return self._repeat(*value)
        position_bit = 1 << len(self.followers)
        self.followers.append(0)
        for byte in self._bytes(opcode, value) - set(SEPARATOR):
            self.reading[byte] |= position_bit
        return _Subexpression(position_bit, position_bit, False)

    def _repeat(self, min_count: int, max_count: int, body: Sequence) -> _Subexpression:
        is_unbounded = max_count is syntax.MAXREPEAT
        expr = subexpr = _Subexpression()
        for i in range(max(min_count, 1) if is_unbounded else max_count):
            subexpr = self._sequence(body)
            expr = self._then(
                expr,
                _Subexpression(
                    subexpr.first, subexpr.last, subexpr.optional or i >= min_count
                ),
            )
        if is_unbounded:
            self._then(subexpr, subexpr)
        return expr

    def _bytes(self, opcode, value) -> set[int]:
        if opcode in (syntax.LITERAL, syntax.RANGE):
            chars = bytes(
                [value] if opcode is syntax.LITERAL else range(value[0], value[1] + 1)
            )
            return set(chars + chars.swapcase() if self._ignore_case else chars)
        if opcode is syntax.NOT_LITERAL:
            return set(range(256)) - self._bytes(syntax.LITERAL, value)
        if opcode is syntax.IN and value[0][0] is syntax.NEGATE:
            return set(range(256)) - self._bytes(opcode, value[1:])
        if opcode is syntax.IN:
            return set().union(*(self._bytes(*member) for member in value))
        raise ValueError(f"an automaton cannot express {opcode} {value}")


def _set_bit_indices(mask: int) -> list[int]:
    return [i for i in range(mask.bit_length()) if mask >> i & 1]


def _subset_construction(
    nfa: _PositionNFA, byte_classes: Sequence[int]
) -> tuple[list[int], np.ndarray]:
    """Convert the NFA to a DFA, returning the reachable position sets and transitions per byte equivalence class."""
    restart_mask = int(nfa.backwards)
    subsets, state_ids, transitions = [1], {1: 0}, []
    for subset in subsets:
        reachable = 0
        for position in _set_bit_indices(subset):
            reachable |= nfa.followers[position]
        targets = [reachable & byte_class | restart_mask for byte_class in byte_classes]
        for target in targets:
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
        transitions.append([state_ids[target] for target in targets])
    return subsets, np.array(transitions)


def _minimise(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the DFA with Moore's algorithm, merging states with the same accept mask and successor groups."""
    groups, num_groups = accepts, 0
    while True:
        group_ids: dict[bytes, int] = {}
        signatures = np.column_stack([groups, groups[transitions]])
        groups = np.array(
            [group_ids.setdefault(row.tobytes(), len(group_ids)) for row in signatures]
        )
        if len(group_ids) == num_groups:
            representatives = np.unique(groups, return_index=True)[1]
            return groups[transitions[representatives]], accepts[representatives]
        num_groups = len(group_ids)
