"""One deterministic automaton over bytes for many search patterns.

Patterns are turned into nondeterministic automata, these into one deterministic automaton
by subset construction, which is then minimised. A pattern's matches are leftmost, longest
and do not overlap, each pattern for itself.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: A byte that no UTF-8 text holds; it ends every match.
END = b"\xff"


@dataclass
class Automaton:
    """``steps[state + classes[byte]]`` is the next state; ``ended`` lists patterns whose match stopped before that byte.

    States are offsets into ``steps``. Those below ``quiet`` end a match.
    """

    classes: bytes
    steps: list[int]
    quiet: int
    start: int
    ended: dict[int, tuple[int, ...]]
    openings: list[_Opening]


@dataclass
class _Nfa:
    """States with moves on sets of bytes (bit masks) and free moves; built from the end backwards."""

    moves: list[tuple[int, int]] = field(default_factory=list)
    free: list[tuple[int, ...]] = field(default_factory=list)

    def state(self, mask: int = 0, target: int = -1, free: tuple[int, ...] = ()) -> int:
        self.moves.append((mask, target))
        self.free.append(free)
        return len(self.moves) - 1

    def closure(self, states: set[int]) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return frozenset(found)


class _Pattern:
    """Parser of patterns: characters, ``[classes]``, ``(groups|of choices)``, ``\\xHH``, and ``? * + {n} {n,}``."""

    def __init__(self, text: str):
        self.text, self.at = text, 0
        self.tree = self.choice()
        if self.at < len(text):
            raise ValueError(f"unexpected {text[self.at]!r} at {self.at} in {text!r}")

    def peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def choice(self) -> tuple:
        parts = [self.sequence()]
        while self.peek() == "|":
            self.take()
            parts.append(self.sequence())
        return ("choice", parts)

    def sequence(self) -> tuple:
        parts = []
        while self.peek() not in ("", "|", ")"):
            parts.append(self.repeated(self.item()))
        return ("sequence", parts)

    def repeated(self, part: tuple) -> tuple:
        if self.peek() == "{":
            least, comma, _ = self.text[self.at + 1 : self.text.index("}", self.at)].partition(",")
            self.at = self.text.index("}", self.at) + 1
            return ("sequence", [part] * int(least) + ([("star", part)] if comma else []))
        if self.peek() in ("?", "*", "+") and self.peek():
            sign = self.take()
            return {"?": ("choice", [part, ("sequence", [])]), "*": ("star", part), "+": ("sequence", [part, ("star", part)])}[sign]
        return part

    def item(self) -> tuple:
        if self.peek() == "(":
            self.take()
            inner = self.choice()
            if self.peek() != ")":
                raise ValueError(f"open group in {self.text!r}")
            self.take()
            return inner
        if self.peek() != "[":
            return ("bytes", 1 << self.character())
        self.take()
        mask = 0
        while self.peek() != "]":
            first = last = self.character()
            if self.peek() == "-" and self.text[self.at + 1 : self.at + 2] != "]":
                self.take()
                last = self.character()
            for code in range(first, last + 1):
                mask |= 1 << code
        self.take()
        return ("bytes", mask)

    def character(self) -> int:
        c = self.take()
        if c == "\\":
            c = self.take()
            if c == "x":
                self.at += 2
                return int(self.text[self.at - 2 : self.at], 16)
        if ord(c) > 127:
            raise ValueError(f"only ASCII characters can be matched, not {c!r}")
        return ord(c)


def _build(nfa: _Nfa, tree: tuple, target: int) -> int:
    """Add states for ``tree`` that lead to ``target``; returns the first of them."""
    kind, parts = tree
    if kind == "bytes":
        return nfa.state(parts, target)
    if kind == "choice":
        return nfa.state(free=tuple(_build(nfa, part, target) for part in parts))
    if kind == "star":
        loop = nfa.state()
        nfa.free[loop] = (_build(nfa, parts, loop), target)
        return loop
    for part in reversed(parts):
        target = _build(nfa, part, target)
    return target


class _Search:
    """One pattern's search: sets of live states, ordered by where their match began."""

    def __init__(self, text: str, any_case: bool):
        self.text, self.nfa = text, _Nfa()
        self.accept = self.nfa.state()
        self.first = self.nfa.closure({_build(self.nfa, _Pattern(text).tree, self.accept)})
        if self.accept in self.first:
            raise ValueError(f"{text!r} matches the empty text")
        if any_case:
            self.nfa.moves = [(mask | _swapped(mask), to) for mask, to in self.nfa.moves]
        self.known: dict[tuple, tuple] = {}

    def masks(self) -> set[int]:
        return {mask for mask, _ in self.nfa.moves if mask}

    def step(self, live: tuple, byte: int) -> tuple[tuple, bool]:
        """The next live sets, and whether a match stopped before ``byte``."""
        if (live, byte) not in self.known:
            self.known[live, byte] = self._step(live, byte)
        return self.known[live, byte]

    def _step(self, live: tuple, byte: int) -> tuple[tuple, bool]:
        matched = bool(live) and self.accept in live[0]
        after, seen = [], set()
        for states in live if matched else (*live, self.first):
            moved = {to for mask, to in (self.nfa.moves[s] for s in states) if mask >> byte & 1}
            moved = self.nfa.closure(moved) - seen
            if not moved:
                continue
            seen |= moved
            after.append(moved)
            if self.accept in moved:
                break
        if matched and not after:
            return self._step((), byte)[0], True
        if any(self.accept in states for states in after[1:]) or (matched and self.accept not in after[0]):
            raise ValueError(f"{self.text!r} needs more than one pass: a match must grow byte by byte and start before all others")
        return tuple(after), False


class _Opening:
    """Finds where a match began, by reading the mirrored pattern backwards from its end."""

    def __init__(self, text: str, any_case: bool):
        self.nfa = _Nfa()
        self.accept = self.nfa.state()
        self.first = self.nfa.closure({_build(self.nfa, _mirrored(_Pattern(text).tree), self.accept)})
        if any_case:
            self.nfa.moves = [(mask | _swapped(mask), to) for mask, to in self.nfa.moves]
        self.known: dict[tuple[frozenset[int], int], frozenset[int]] = {}

    def find(self, data: bytes, least: int, end: int) -> int:
        """The earliest place from ``least`` on from which ``data`` matches up to ``end``."""
        states, begin = self.first, end
        for place in range(end - 1, least - 1, -1):
            key = (states, data[place])
            if key not in self.known:
                self.known[key] = self.nfa.closure({to for mask, to in (self.nfa.moves[s] for s in states) if mask >> data[place] & 1})
            states = self.known[key]
            if not states:
                break
            if self.accept in states:
                begin = place
        return begin


def _mirrored(tree: tuple) -> tuple:
    kind, parts = tree
    if kind == "bytes":
        return tree
    if kind == "star":
        return kind, _mirrored(parts)
    return kind, [_mirrored(part) for part in (reversed(parts) if kind == "sequence" else parts)]


def _swapped(mask: int) -> int:
    """The bytes of the same letters in the other case."""
    upper, lower = ((1 << 26) - 1) << 65, ((1 << 26) - 1) << 97
    return (mask & upper) << 32 | (mask & lower) >> 32


def compile_patterns(patterns: list[tuple[str, bool]]) -> Automaton:
    """Compile (pattern, whether letters match in either case) into one minimal automaton.

    Refuses patterns whose matches one pass cannot tell: those that match nothing at all,
    that can go on after a match without being one byte by byte, or that begin before a
    complete match and are still open when it ends.
    """
    searches = [_Search(text, any_case) for text, any_case in patterns]
    masks = sorted(set().union(*(s.masks() for s in searches)))
    kinds: dict[tuple, int] = {}
    classes = bytes(kinds.setdefault(tuple(mask >> byte & 1 for mask in masks), len(kinds)) for byte in range(256))
    examples = [classes.index(c) for c in range(len(kinds))]

    start = (tuple(() for _ in searches), ())
    numbers, order, rows = {start: 0}, [start], []
    for live, _ in order:
        row = []
        for byte in examples:
            results = [search.step(own, byte) for search, own in zip(searches, live)]
            state = (tuple(r[0] for r in results), tuple(i for i, r in enumerate(results) if r[1]))
            if state not in numbers:
                numbers[state] = len(order)
                order.append(state)
            row.append(numbers[state])
        rows.append(row)
    steps, quiet, first, ended = _minimal(np.array(rows), [ended for _, ended in order])
    return Automaton(classes, steps, quiet, first, ended, [_Opening(*pattern) for pattern in patterns])


def _minimal(steps: np.ndarray, ended: list[tuple[int, ...]]) -> tuple[list[int], int, int, dict[int, tuple[int, ...]]]:
    """Merge states that no text can tell apart, those that end a match first, and number them by their offsets."""
    outputs = sorted(set(ended), key=lambda e: (not e, e))
    part = np.array([outputs.index(e) for e in ended])
    while True:
        _, finer = np.unique(np.column_stack([part, part[steps]]), axis=0, return_inverse=True)
        finer = finer.reshape(-1)
        if finer.max() == part.max():
            break
        part = finer
    _, kept = np.unique(part, return_index=True)
    width = steps.shape[1]
    merged = part[steps[kept]] * width
    quiet = int(sum(bool(ended[s]) for s in kept)) * width
    return merged.reshape(-1).tolist(), quiet, int(part[0]) * width, {i * width: ended[s] for i, s in enumerate(kept) if ended[s]}


def matches(automaton: Automaton, text: bytes) -> list[tuple[int, int, int]]:
    """All matches (pattern, start, end) in one UTF-8 text, which is read once."""
    steps, quiet, state = automaton.steps, automaton.quiet, automaton.start
    stops = []
    for place, kind in enumerate((text + END).translate(automaton.classes)):
        state = steps[state + kind]
        if state < quiet:
            stops.append((state, place))
    found, last = [], [0] * len(automaton.openings)
    for state, end in stops:
        for pattern in automaton.ended[state]:
            found.append((pattern, automaton.openings[pattern].find(text, last[pattern], end), end))
            last[pattern] = end
    return found
