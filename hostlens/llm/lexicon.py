"""Misspelling-tolerant lookup of words in a lexicon.

The lexicon is a trie.  Reading a word runs the Levenshtein automata of all terms at once:
a state is a set of (trie node, edits so far).  States and their transitions are computed
when first met and then kept, so most words cost a few dictionary lookups until no term is
left within reach.
"""

from __future__ import annotations

MOST_STATES = 20_000
START = "^"
"""Marks a term that stands for all words beginning with it."""


class _State:
    """Nodes within reach, and the best (weight, term, edits) if the word goes on or ends here."""

    __slots__ = ("reach", "begun", "ended", "next")

    def __init__(self, reach: frozenset, begun: tuple | None, ended: tuple | None):
        self.reach, self.begun, self.ended = reach, begun, ended
        self.next: dict[str, _State] = {}


class Lexicon:
    def __init__(self, terms: dict[str, float]):
        """``terms``: weight by term; ``^abc`` matches beginnings of words, ``abc`` whole words."""
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[list[tuple[str, int]]] = [[]]
        self.terms = terms
        for term in terms:
            text, node = term.removeprefix(START), 0
            for char in text:
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                    self.ends.append([])
                node = self.children[node][char]
            self.ends[node].append((term, edits_allowed(term)))
        self.most = max(map(edits_allowed, terms), default=0)
        self.states: dict[frozenset, _State] = {}
        self.first = self._state({(0, 0)})

    def _state(self, reached: set[tuple[int, int]]) -> _State:
        """Add what is reached by characters missing from the word; keep the fewest edits."""
        best: dict[int, int] = {}
        queue = list(reached)
        while queue:
            node, edits = queue.pop()
            if edits <= self.most and edits < best.get(node, self.most + 1):
                best[node] = edits
                queue += [(child, edits + 1) for child in self.children[node].values()]
        reach = frozenset(best.items())
        if len(self.states) > MOST_STATES:  # rare ones pile up over many texts
            self.states.clear()
            self.first.next.clear()
        if reach not in self.states:
            hits = [(self.terms[term] - edits, term, edits) for node, edits in reach
                    for term, most in self.ends[node] if edits <= most]
            self.states[reach] = _State(reach, max((h for h in hits if h[1][0] == START), default=None),
                                        max(hits, default=None))
        return self.states[reach]

    def _follow(self, state: _State, char: str) -> _State:
        after = set()
        for node, edits in state.reach:
            after.add((node, edits + 1))  # a character too many
            after.update((child, edits + (other != char)) for other, child in self.children[node].items())
        state.next[char] = self._state(after)
        return state.next[char]

    def look_up(self, word: str) -> tuple[float, str, int] | None:
        """(weight less one per edit, term, edits) of the best match."""
        state, best = self.first, None
        for char in word:
            state = state.next.get(char) or self._follow(state, char)
            if not state.reach:
                return best
            if state.begun and (best is None or state.begun > best):
                best = state.begun
        hit = state.ended if word else None
        return max(hit, best) if hit and best else hit or best


def edits_allowed(term: str) -> int:
    """None for terms that are near too many ordinary words."""
    return 0 if len(term) < 5 + 2 * term.startswith(START) else 1
