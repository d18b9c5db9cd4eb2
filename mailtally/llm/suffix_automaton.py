"""The generalised suffix automaton: the smallest automaton for all substrings of several texts."""

from collections.abc import Iterable, Iterator

ROOT = 0


class SuffixAutomaton:
    """Suffix automaton built online (Blumer et al., 1985), with at most two states per symbol.

    A state represents the substrings that share a set of end positions. For each state, ``lengths``
    holds the longest substring's length, ``links`` the suffix link, and ``moves`` the transitions.
    """

    def __init__(self) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]

    def add(self, symbols: Iterable[int]) -> list[int]:
        """Add a text, and return the state of each of its prefixes."""
        states = [ROOT]
        for symbol in symbols:
            states.append(self._extend(states[-1], symbol))
        return states[1:]

    def matching_statistics(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each symbol."""
        state, length = ROOT, 0
        for symbol in symbols:
            while state != ROOT and symbol not in self.moves[state]:
                state = self.links[state]
                length = self.lengths[state]
            if symbol in self.moves[state]:
                state = self.moves[state][symbol]
                length = length + 1
            yield state, length

    def suffix_states(self, state: int) -> Iterator[int]:
        """Yield ``state`` and every state along its suffix links, excluding the root."""
        while state != ROOT:
            yield state
            state = self.links[state]

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self.moves[last]:
            return self._exact_target(last, symbol)
        state = self._new_state({}, ROOT, self.lengths[last] + 1)
        while last >= ROOT and symbol not in self.moves[last]:
            self.moves[last][symbol] = state
            last = self.links[last]
        if last >= ROOT:
            self.links[state] = self._exact_target(last, symbol)
        return state

    def _exact_target(self, source: int, symbol: int) -> int:
        """Return a transition's target, cloning it if it also represents longer substrings."""
        target = self.moves[source][symbol]
        length = self.lengths[source] + 1
        if self.lengths[target] == length:
            return target
        clone = self._new_state(dict(self.moves[target]), self.links[target], length)
        self.links[target] = clone
        while source >= ROOT and self.moves[source].get(symbol) == target:
            self.moves[source][symbol] = clone
            source = self.links[source]
        return clone

    def _new_state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.moves) - 1
