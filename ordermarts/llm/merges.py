"""What follows from the merge order of a byte-pair vocabulary."""

from __future__ import annotations

from collections.abc import Mapping
from typing import AnyStr, Generic


class Merges(Generic[AnyStr]):
    """Pairs of neighbours are joined by the order of the joined token, least first, and
    the leftmost first where orders are equal."""

    def __init__(self, order: Mapping[AnyStr, float]):
        self.order = order
        self._halves: dict[AnyStr, tuple[AnyStr, AnyStr] | None] = {}

    def halves(self, token: AnyStr) -> tuple[AnyStr, AnyStr] | None:
        """The two parts that are joined last when the token is encoded alone; None if
        its joins never arrive at the whole token, or if it has one character."""
        if token not in self._halves:
            parts, found = [token[i:i + 1] for i in range(len(token))], None
            while len(parts) > 1:
                joined = [(self.order[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.order]
                if not joined:
                    break
                if len(parts) == 2:
                    found = parts[0], parts[1]
                _, i = min(joined)
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self._halves[token] = found
        return self._halves[token]

    def whole(self, token: AnyStr) -> bool:
        """Whether the token, encoded alone, stays one token."""
        return len(token) == 1 or self.halves(token) is not None

    def stay_apart(self, left: AnyStr, right: AnyStr) -> bool:
        """Whether the text ``left + right`` is encoded as these two tokens.

        Goes back in time through the joins at their common border. If the two parts
        beside it could have been joined before either got its next partner, they were.
        """
        order = self.order
        next_join = (float("inf"), 0)
        while True:
            across = order.get(left + right)
            if across is not None and (across, 1) < next_join:
                return False
            made_left = (order[left], 0) if len(left) > 1 else None
            made_right = (order[right], 2) if len(right) > 1 else None
            if made_left is None and made_right is None:
                return True
            if made_right is None or (made_left is not None and made_left > made_right):
                next_join, left = made_left, self.halves(left)[1]
            else:
                next_join, right = made_right, self.halves(right)[0]
