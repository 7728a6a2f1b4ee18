"""A word-level suffix automaton (Blumer et al., 1985) for computing matching statistics."""

from collections.abc import Hashable, Iterable


class SuffixAutomaton:
    """Indexes every substring of ``symbols`` with the end position of its first occurrence.

    Each state represents the substrings that share the same end positions. ``longest`` is the
    length of its longest substring, and ``link`` is its suffix link.
    """

    def __init__(self, symbols: Iterable[Hashable]):
        transitions = [{}]
        link = [-1]
        max_length = [0]
        first_end = [-1]
        last = 0
        for position, symbol in enumerate(symbols):
            state, last = last, len(transitions)
            transitions.append({})
            link.append(0)
            max_length.append(position + 1)
            first_end.append(position)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = link[state]
            if state < 0:
                continue
            target = transitions[state][symbol]
            if max_length[target] == max_length[state] + 1:
                link[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            link.append(link[target])
            max_length.append(max_length[state] + 1)
            first_end.append(first_end[target])
            link[target] = link[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = link[state]
        self.moves = transitions
        self.link = link
        self.longest = max_length
        self.first_end = first_end

    def matching_statistics(
        self, symbols: Iterable[Hashable], limits: Iterable[int]
    ) -> list[int]:
        """Return the length of the longest match ending at each position of ``symbols``.

        Only occurrences that end before that position's limit count. Limits must be non-decreasing.
        """
        transitions = self.moves
        link = self.link
        max_length = self.longest
        first_end = self.first_end
        lengths = []
        state = length = 0
        for symbol, limit in zip(symbols, limits, strict=True):
            while True:
                target = transitions[state].get(symbol)
                if target is not None and first_end[target] < limit:
                    state, length = target, length + 1
                    break
                if not state:
                    break
                state = link[state]
                length = max_length[state]
            lengths.append(length)
        return lengths
