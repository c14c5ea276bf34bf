"""Fuzzy lexicon lookup by edit distance.

The lexicon's trie is intersected with a Levenshtein automaton (Schulz and Mihov, "Fast string
correction with Levenshtein automata", 2002). Each product state maps the trie nodes reachable from
the input so far to their minimum edit distance. States are built lazily and cached, so a lookup
costs one transition per character, regardless of the size of the lexicon.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

MAX_STATES = 200_000


@dataclass(eq=False, slots=True)
class _TrieNode:
    """A trie node. `budget` is the maximum edit distance allowed by any term in its subtree."""

    children: dict[str, _TrieNode] = field(default_factory=dict)
    budget: int = 0
    term: str | None = None


@dataclass(eq=False, slots=True)
class _State:
    edits: dict[_TrieNode, int]
    match: tuple[int, str] | None
    moves: dict[str, _State] = field(default_factory=dict)


class FuzzyLexicon:
    """Lexicon with a maximum edit distance (insertions, deletions, substitutions) per term."""

    def __init__(self, edit_budgets: Mapping[str, int]):
        self._budgets = edit_budgets
        self._root = _TrieNode()
        for term, budget in edit_budgets.items():
            path = [self._root]
            for char in term:
                path.append(path[-1].children.setdefault(char, _TrieNode()))
            for node in path:
                node.budget = max(node.budget, budget)
            path[-1].term = term
        self._forget_states()

    def closest(self, word: str) -> tuple[int, str] | None:
        """Return (distance, term) for the closest term within its edit budget, or None.

        Ties are broken by lexicographic order.
        """
        if len(self._states) > MAX_STATES:
            self._forget_states()
        state = self._start
        for char in word:
            state = state.moves.get(char) or self._move(state, char)
            if not state.edits:
                return None
        return state.match

    def _forget_states(self) -> None:
        self._states: dict[frozenset, _State] = {}
        self._start = self._state([(self._root, 0)])

    def _move(self, state: _State, char: str) -> _State:
        frontier = []
        for node, edits in state.edits.items():
            if char in node.children:
                frontier.append((node.children[char], edits))
            if edits < node.budget:
                # Treat the character as an insertion (same node) or a substitution (any child).
                frontier += [
                    (target, edits + 1) for target in (node, *node.children.values())
                ]
        state.moves[char] = self._state(frontier)
        return state.moves[char]

    def _state(self, frontier: list[tuple[_TrieNode, int]]) -> _State:
        """Get or create the state for these nodes and their descendants reachable by deletions."""
        min_edits: dict[_TrieNode, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, node.budget + 1):
                min_edits[node] = edits
                if edits < node.budget:
                    frontier += [(child, edits + 1) for child in node.children.values()]
        key = frozenset(min_edits.items())
        if key not in self._states:
            candidates = (
                (edits, node.term)
                for node, edits in min_edits.items()
                if node.term is not None
            )
            matches = (c for c in candidates if c[0] <= self._budgets[c[1]])
            self._states[key] = _State(min_edits, min(matches, default=None))
        return self._states[key]
