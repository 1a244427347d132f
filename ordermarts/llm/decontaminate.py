"""Finding and removing passages of test items in training texts.

All test items go into one suffix automaton over words. While a text's words
stream through it, the automaton's state tells the longest run of words up to
here that some item contains. Runs of at least ``WINDOW`` words are hits, and so
is a shorter item that occurs as a whole.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermarts.llm.texts import map_rows, utf8

WINDOW = 10
#: Characters of test items in one automaton; larger benchmarks have several.
MAX_ITEM_CHARS = 20_000_000
_NOT_WORD = bytes(c for c in range(128) if not chr(c).isalnum())
_SPACED = bytes.maketrans(_NOT_WORD, b" " * len(_NOT_WORD))
_WORD = re.compile(rb"[a-zA-Z0-9\x80-\xff]+")


def words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and all non-ASCII characters, A-Z in lower case."""
    return text.lower().translate(_SPACED).split()


class ItemAutomaton:
    """A suffix automaton of the items' words that knows which items hold a run."""

    def __init__(self, items: Iterable[tuple[str, bytes]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        read = [(item, words(text)) for item, text in items]
        for _, item_words in read:
            last = 0
            for word in item_words:
                last = self._extended(last, word)
        self.owners: dict[int, set[str]] = defaultdict(set)
        whole: dict[int, set[tuple[int, str]]] = defaultdict(set)
        for item, item_words in read:
            state = 0
            for word in item_words:
                up = state = self.next[state][word]
                while self.length[up] >= window and item not in self.owners[up]:
                    self.owners[up].add(item)
                    up = self.link[up]
            if 0 < len(item_words) < window:
                whole[state].add((len(item_words), item))
        self._index(whole)

    def _state(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, before: int, word: bytes) -> int:
        """The state after ``word`` for just the runs of ``before``."""
        state = self.next[before][word]
        if self.length[state] == self.length[before] + 1:
            return state
        copy = self._state(self.length[before] + 1, self.link[state], dict(self.next[state]))
        self.link[state] = copy
        while before >= 0 and self.next[before].get(word) == state:
            self.next[before][word] = copy
            before = self.link[before]
        return copy

    def _extended(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _index(self, whole: dict[int, set[tuple[int, str]]]) -> None:
        """For each state: the shortest run to report, whole short items that end
        there, and the state of the last ``window`` words."""
        self.short: list[tuple[tuple[int, str], ...]] = [()] * len(self.next)
        self.top = [0] * len(self.next)
        self.least = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            up = self.link[state]
            self.short[state] = (*sorted(whole.get(state, ())), *self.short[up])
            if self.length[state] >= self.window:
                self.top[state] = self.top[up] or state
            self.least[state] = min([self.window, *(n for n, _ in self.short[state])])

    def hits(self, text_words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Spans [first, last) of hit words, in order, and the items found."""
        following, link, length, least = self.next, self.link, self.length, self.least
        spans: list[list[int]] = []
        tops, found = set(), set()
        state = run = 0
        for at, word in enumerate(text_words, 1):
            after = following[state].get(word)
            if after is None:
                while state and word not in following[state]:
                    state = link[state]
                run, after = length[state], following[state].get(word)
                if after is None:
                    continue
            state, run = after, run + 1
            if run < least[state]:
                continue
            size = 0
            if run >= self.window:
                size = run
                tops.add(self.top[state])
            for n, item in self.short[state]:
                if n <= run:
                    size = max(size, n)
                    found.add(item)
            if size:
                first = at - size
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append([first, at])
        return spans, found.union(*(self.owners[top] for top in tops))


def _automata(items: DataFrame):
    """One automaton for each part of the items that fits in memory."""
    items = items.select(F.col("item_id").cast("string"), utf8())
    chars = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = chars // MAX_ITEM_CHARS + 1
    for part in range(parts):
        yield ItemAutomaton(map(tuple, items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()))


def found_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: ``n_words``, the hit ``spans`` of words and the ``items`` found.

    ``items`` has ``item_id`` and ``text``. Null and empty texts have no words,
    an item without words is never found, and items with equal texts are found
    together. Each row of ``docs`` gives one row, whatever its ``doc_id``.
    """
    automata = [docs.sparkSession.sparkContext.broadcast(a) for a in _automata(items)]

    def start():
        def rows(doc_id, text):
            text_words = words(text)
            hits = [a.value.hits(text_words) for a in automata]
            yield doc_id, len(text_words), _merged([span for spans, _ in hits for span in spans]), sorted(set().union(*(names for _, names in hits)))

        return rows

    return map_rows(docs.select("doc_id", utf8()), start, "doc_id long, n_words long, spans array<array<int>>, items array<string>")


def passage_report(found: DataFrame) -> DataFrame:
    """Counts of words, hit words and items for each document."""
    def start():
        def rows(doc_id, n_words, spans, items):
            yield doc_id, n_words, sum(last - first for first, last in spans), len(items), ",".join(items)

        return rows

    counted = map_rows(found, start, "doc_id long, n_words long, n_hit long, n_items long, items string")
    return counted.select("doc_id", "n_words", "n_hit", "n_items", F.sha2("items", 256).alias("items_sha256"),
                          (F.col("n_hit") > 0).alias("contaminated"))


def _merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return out


def without_passages(docs: DataFrame, items: DataFrame, max_share: float = 0.5) -> DataFrame:
    """``docs`` without the passages found in ``items``.

    A text loses each hit span, from its first to its last word. Documents of
    which more than ``max_share`` of the words are hit are dropped whole; texts
    without a hit stay as they are, null and empty ones included.
    """
    automata = [docs.sparkSession.sparkContext.broadcast(a) for a in _automata(items)]
    columns = docs.columns
    at = columns.index("text")

    def start():
        def rows(*row):
            text = (row[at] or "").encode()
            text_words = words(text)
            spans = _merged([span for a in automata for span in a.value.hits(text_words)[0]])
            if sum(last - first for first, last in spans) > max_share * len(text_words):
                return
            if spans:
                places, kept, end = [m.span() for m in _WORD.finditer(text)], [], 0
                for first, last in spans:
                    kept.append(text[end:places[first][0]])
                    end = places[last - 1][1]
                row = (*row[:at], b"".join((*kept, text[end:])).decode(), *row[at + 1:])
            yield row

        return rows

    return map_rows(docs, start, docs.schema)
