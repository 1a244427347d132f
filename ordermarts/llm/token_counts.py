"""Token counts that follow edits of long texts without a new full count.

A text is cut into leaves of some hundred characters at places where every
split pattern of the supported kind also cuts: between a character that is no
white space and a blank or line end after it. Tokens never cross such a place,
so counts of leaves add up. Inner nodes of a binary tree hold the characters
and tokens below them; an edit encodes only the leaves it touches, with one
character of context on either side, and updates the sums above them.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermarts.llm.byte_bpe import PATTERN, read_ranks
from ordermarts.llm.texts import map_rows

LEAF_CHARS = 512
_CUT = re.compile(r"(?<=\S)(?=[ \n])")


class TokenTree:
    """A text whose token count is kept up to date."""

    def __init__(self, text: str, count: Callable[[str], int]):
        self.count = count
        self.encoded_chars = 0
        self._build(self._leaves(text))

    def _leaves(self, text: str) -> list[tuple[str, int]]:
        out, start = [], 0
        while start < len(text) or not out:
            cut = _CUT.search(text, start + LEAF_CHARS)
            end = cut.start() if cut else len(text)
            out.append((text[start:end], self._tokens(text[start:end])))
            start = end
        return out

    def _tokens(self, text: str) -> int:
        self.encoded_chars += len(text)
        return self.count(text)

    def _build(self, leaves: list[tuple[str, int]]) -> None:
        self.size = 1 << (len(leaves) - 1).bit_length()
        self.texts = [text for text, _ in leaves] + [""] * (self.size - len(leaves))
        self.chars = [0] * self.size + [len(text) for text in self.texts]
        self.tokens = [0] * self.size + [n for _, n in leaves] + [0] * (self.size - len(leaves))
        for node in range(self.size - 1, 0, -1):
            self._add_up(node)

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    @property
    def text(self) -> str:
        return "".join(self.texts)

    def _leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf with the character at ``place``, and where it starts."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if place - start >= self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - self.size, start

    def replace(self, start: int, length: int, new: str) -> None:
        """Puts ``new`` in place of ``length`` characters from ``start``; both are
        cut to the text's bounds."""
        total = self.chars[1]
        start = min(max(start, 0), total)
        end = min(start + max(length, 0), total)
        if not total:
            self._build(self._leaves(new))
            return
        first, offset = self._leaf_at(max(start - 1, 0))
        last, _ = self._leaf_at(min(end, total - 1))
        old = "".join(self.texts[first:last + 1])
        leaves = self._leaves(old[:start - offset] + new + old[end - offset:])
        if len(leaves) > last - first + 1:
            kept = list(zip(self.texts, self.tokens[self.size:]))
            self._build([leaf for leaf in kept[:first] + leaves + kept[last + 1:] if leaf[0]] or [("", 0)])
            return
        leaves += [("", 0)] * (last - first + 1 - len(leaves))
        for leaf, (text, tokens) in enumerate(leaves, first):
            self.texts[leaf], self.chars[self.size + leaf], self.tokens[self.size + leaf] = text, len(text), tokens
        low, high = (first + self.size) // 2, (last + self.size) // 2
        while low:
            for node in range(low, high + 1):
                self._add_up(node)
            low, high = low // 2, high // 2


@cache
def token_counter(ranks_path: str) -> Callable[[str], int]:
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks_path), special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def edited_token_counts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token counts of each text before and after its ``edits``.

    ``edits`` is an array of structs (start, length, replacement), applied one
    after the other; null edits, or fields of them, change nothing. ``n_encoded``
    has the characters that the edits had to encode. A null text is empty, and
    ``text_sha256`` is that of the text after the edits.
    """
    def start():
        count = token_counter(ranks_path)

        def rows(doc_id, text, edits):
            tree = TokenTree(text or "", count)
            before, tree.encoded_chars = tree.n_tokens, 0
            for edit in edits or ():
                if edit and None not in edit.values():
                    tree.replace(*edit.values())
            yield doc_id, before, tree.n_tokens, tree.encoded_chars, tree.text

        return rows

    counted = map_rows(docs.select("doc_id", "text", "edits"), start,
                       "doc_id long, n_tokens_before long, n_tokens long, n_encoded long, text string")
    return counted.withColumn("text_sha256", F.sha2("text", 256)).drop("text")
