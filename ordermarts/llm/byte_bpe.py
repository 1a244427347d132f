"""Byte-level BPE by a finite-state transducer that is built as texts need it.

BPE of a string is the one cut into tokens in which each two neighbours, taken
alone, are encoded as these two tokens. So a machine can read bytes from left
to right and keep, for each place where a token may have begun, the token
before that place and the tokens not yet written. Such a set is one state; its
successors are worked out on first use and remembered. Tokens on which all
members of the set agree are written at once: how far the machine has to look
ahead is bounded by the longest token.

Decoding streams too: token bytes pass through an incremental UTF-8 decoder,
which holds back an unfinished character until its last byte arrives.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import sha256
from itertools import chain, islice
from os.path import commonprefix

import regex
from pyspark.sql import DataFrame

from ordermarts.llm.merges import Merges
from ordermarts.llm.texts import map_rows, utf8

#: How the vocabularies in rank files expect texts to be split before merging.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Beyond these counts, a worker forgets the newer half of what it has remembered.
MAX_STATES, MAX_PIECES = 120_000, 300_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base64 token and a rank a line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class Transducer:
    """Encodes byte strings by the given ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.merges = ranks, Merges(ranks)
        self.begun = {part: part for part in {token[:n] for token in ranks for n in range(1, len(token))}}
        self.tokens = {token: token for token in ranks}
        self.neighbours: dict[tuple[bytes, bytes], bool] = {}
        start = ((b"", b"", ()),)
        self.number = {start: 0}
        self.states = [start]
        self.moves: dict[int, tuple[int, tuple[int, ...]]] = {}

    def _forget(self) -> None:
        """Drops the newer half of the states: what texts need often, they needed early."""
        half = len(self.states) // 2
        for key in self.states[half:]:
            del self.number[key]
        del self.states[half:]
        self.moves = {at: move for at, move in self.moves.items() if at >> 8 < half and move[0] < half}

    def _may_follow(self, before: bytes, token: bytes) -> bool:
        pair = before, token
        if pair not in self.neighbours:
            if len(self.neighbours) >= MAX_PIECES:
                self.neighbours.clear()
            self.neighbours[pair] = self.merges.whole(token) and (not before or self.merges.stay_apart(before, token))
        return self.neighbours[pair]

    def _move(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        after, ended = [], None
        for begun, before, waiting in self.states[state]:
            begun += bytes((byte,))
            if ended is None and begun in self.ranks and self._may_follow(before, begun):
                ended = b"", self.tokens[begun], (*waiting, self.ranks[begun])
            if begun in self.begun:
                after.append((self.begun[begun], before, waiting))
        after.append(ended)
        sure = tuple(commonprefix([waiting for _, _, waiting in after]))
        key = tuple((begun, before, waiting[len(sure):]) for begun, before, waiting in after)
        if key not in self.number:
            self.number[key] = len(self.states)
            self.states.append(key)
        self.moves[state << 8 | byte] = move = self.number[key], sure
        return move

    def encode(self, piece: bytes) -> tuple[int, ...]:
        """The ids of one piece of the split text."""
        if piece in self.ranks:
            return (self.ranks[piece],)
        if len(self.states) > MAX_STATES:
            self._forget()
        state, out, moves = 0, [], self.moves
        for byte in piece:
            state, sure = moves.get(state << 8 | byte) or self._move(state, byte)
            out += sure
        return (*out, *self.states[state][-1][2])


class Codec:
    """Texts to ids and back."""

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer = Transducer(ranks)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str) -> list[int]:
        pieces = self.split(text)
        if len(self.known) > MAX_PIECES:
            self.known = dict(islice(self.known.items(), MAX_PIECES // 2))
        for piece in set(pieces).difference(self.known):
            self.known[piece] = self.transducer.encode(piece.encode())
        return list(chain.from_iterable(map(self.known.__getitem__, pieces)))

    def decode(self, ids: Iterable[int], chunk: int = 4096) -> Iterator[str]:
        """The text in parts; no part ends within a character."""
        ids, characters = iter(ids), codecs.getincrementaldecoder("utf-8")("replace")
        while part := list(islice(ids, chunk)):
            yield characters.decode(b"".join(map(self.tokens.__getitem__, part)))
        yield characters.decode(b"", final=True)


@cache
def codec(ranks_path: str) -> Codec:
    """One codec for each worker process and rank file, so that later tasks know what earlier ones met."""
    return Codec(read_ranks(ranks_path))


def encoded(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and the token ids of each text.

    A null or empty text has no ids. Rows of equal texts or ids are kept. The
    rank file has to be readable under the same path on every executor.
    """
    def start():
        encode = codec(ranks_path).encode
        return lambda doc_id, text: [(doc_id, encode(text.decode("utf-8", "replace")))]

    return map_rows(docs.select("doc_id", utf8()), start, "doc_id long, ids array<int>")


def decoded(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and the text of each list of ``ids``; null ids give an empty text."""
    def start():
        decode = codec(ranks_path).decode
        return lambda doc_id, ids: [(doc_id, "".join(decode(ids or ())))]

    return map_rows(tokens.select("doc_id", "ids"), start, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encodes each text, decodes the ids again and returns digests of both."""
    def start():
        both = codec(ranks_path)
        names = {rank: str(rank) for rank in both.tokens}

        def digests(doc_id, text):
            ids = both.encode(text.decode("utf-8", "replace"))
            back = sha256()
            for part in both.decode(ids):
                back.update(part.encode())
            yield doc_id, len(ids), sha256(",".join(map(names.__getitem__, ids)).encode()).hexdigest(), back.hexdigest()

        return digests

    return map_rows(docs.select("doc_id", utf8()), start,
                    "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, the ``ids`` of each text and the ``text`` decoded from them.

    Each task has a codec of its own, which goes with it: other steps of a pipeline
    use the same workers and need the memory.
    """
    def start():
        both = Codec(read_ranks(ranks_path))

        def rows(doc_id, text):
            ids = both.encode(text.decode("utf-8", "replace"))
            yield doc_id, ids, "".join(both.decode(ids))

        return rows

    return map_rows(docs.select("doc_id", utf8()), start, "doc_id long, ids array<int>, text string")
