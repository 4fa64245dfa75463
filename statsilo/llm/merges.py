"""The merge rules of a byte-pair vocabulary, asked about neighbouring pieces.

A division of a text into pieces is the one that byte-pair merging gives
exactly if every two neighbours stay apart when they are merged by themselves.
So each beginning of a text has one last piece, which can be found from left
to right. Encoders and counters build on that.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

# Answers remembered about neighbours (about 150 bytes each).
REMEMBERED = 200_000


def merged(symbols: Sequence[str], rank: Callable[[str, str], float | None]) -> list[str]:
    """Byte-pair merging: join the neighbours of lowest rank, leftmost first, until none can be joined."""
    parts = list(symbols)
    while len(parts) > 1:
        ranks = [(r, i) for i in range(len(parts) - 1) if (r := rank(parts[i], parts[i + 1])) is not None]
        if not ranks:
            break
        at = min(ranks)[1]
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


class Neighbours:
    """Whether two pieces can stand side by side."""

    def __init__(self, symbols: Callable[[str], list[str]], rank: Callable[[str, str], float | None]):
        """``symbols`` cuts a piece into the symbols merging starts with."""
        self.symbols, self.rank = symbols, rank
        self.known: dict[tuple[str, str], bool] = {}

    def fit(self, left: str, right: str) -> bool:
        """``left`` may be empty: then ``right`` stands at the beginning."""
        pair = left, right
        answer = self.known.get(pair)
        if answer is None:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            symbols = self.symbols(right)
            answer = merged(symbols, self.rank) == [right] and (
                not left or merged(self.symbols(left) + symbols, self.rank) == [left, right])
            self.known[pair] = answer
        return answer
