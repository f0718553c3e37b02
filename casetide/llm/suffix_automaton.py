"""A suffix automaton over passages of words (Blumer et al., 1985), for use inside a task."""

from collections.abc import Hashable, Iterable, Iterator
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """Accepts every run of words of the passages that were added to it.

    Each list has an entry per state: its moves by word, its suffix link, the length of its longest
    run, and the place of the first passage that holds its runs. State 0 is the empty run.
    """

    moves: list[dict]
    links: list[int]
    lengths: list[int]
    firsts: list

    @classmethod
    def empty(cls) -> "SuffixAutomaton":
        """An automaton without passages."""
        return cls([{}], [-1], [0], [None])

    def add(self, words: Iterable[Hashable], place) -> None:
        """Add a passage. Passages must come in the order of their places."""
        moves, links, lengths, firsts = self
        last = 0
        for word in words:
            if word in moves[last]:
                last = self._exact_target(last, word)
                continue
            state, last = last, len(moves)
            moves.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            firsts.append(place)
            while state >= 0 and word not in moves[state]:
                moves[state][word] = last
                state = links[state]
            if state >= 0:
                links[last] = self._exact_target(state, word)

    def _exact_target(self, state: int, word: Hashable) -> int:
        """The state whose longest run is that of ``state`` and ``word``, split off if need be."""
        moves, links, lengths, firsts = self
        target, split = moves[state][word], len(moves)
        if lengths[target] == lengths[state] + 1:
            return target
        moves.append(moves[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        firsts.append(firsts[target])
        links[target] = split
        while state >= 0 and moves[state].get(word) == target:
            moves[state][word] = split
            state = links[state]
        return split

    def matching_statistics(self, words: Iterable[Hashable], before) -> Iterator[int]:
        """At each word, the longest run ending there that a passage placed ``before`` holds."""
        moves, links, lengths, firsts = self
        state = length = 0
        for word in words:
            while True:
                target = moves[state].get(word)
                if target and firsts[target] < before:
                    state, length = target, length + 1
                    break
                if not state:
                    break
                state = links[state]
                length = lengths[state]
            yield length
