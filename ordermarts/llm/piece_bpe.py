"""SentencePiece models of the merge type (BPE): encoding by a prefix table, and decoding.

A merge-type encoding is the one cut of a text into pieces in which each two
neighbours, taken alone, are encoded as these two pieces. So each prefix of a
text has one possible last piece: among the pieces that end there, the one that
fits the last piece of the prefix before it. An automaton finds the pieces that
end at each character, the table keeps the one that fits, and the pieces are read
off backwards from the end of the text.

Texts are cut beforehand where no piece of the model can reach across, so that
words that return are looked up instead of encoded again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import cache
from hashlib import sha256
from itertools import chain, islice
from string import punctuation

import ahocorasick
from pyspark.sql import DataFrame

from ordermarts.llm.merges import Merges
from ordermarts.llm.texts import map_rows, utf8

#: Stands for a space within pieces.
MARK = "▁"
#: Beyond this count, the newer half of the remembered words (or pairs) is forgotten.
MAX_WORDS = 400_000
#: Longer stretches without a space are encoded each time.
MAX_WORD_CHARS = 60


class PieceModel:
    """Encodes and decodes by the pieces and scores of a model file.

    The model has to be of the merge type, with byte pieces for unknown characters,
    and must leave texts as they are apart from marking spaces.
    """

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        kinds, rules = model.SentencePiece, model.normalizer_spec
        if model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback or (
                rules.precompiled_charsmap or rules.remove_extra_whitespaces):
            raise ValueError("need a merge-type model with byte pieces and without text normalization")
        self.prefix = MARK if rules.add_dummy_prefix else ""
        order: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.bytes_of: list[bytes] = []
        self.byte_ids = [0] * 256
        for i, piece in enumerate(model.pieces):
            surface = b""
            if piece.type == kinds.NORMAL:
                self.ids[piece.piece], order[piece.piece] = i, -piece.score
                surface = piece.piece.replace(MARK, " ").encode()
            elif piece.type == kinds.BYTE:
                value = int(piece.piece[3:5], 16)
                self.byte_ids[value], surface = i, bytes((value,))
            elif piece.type == kinds.UNKNOWN:
                surface = model.trainer_spec.unk_surface.encode()
            elif piece.type != kinds.CONTROL:
                raise ValueError(f"pieces like {piece.piece} are not supported")
            self.bytes_of.append(surface)
        self.merges = Merges(order)
        self.matches = ahocorasick.Automaton()
        for piece in filter(self.merges.whole, self.ids):
            self.matches.add_word(piece, (piece, len(piece)))
        self.matches.make_automaton()
        self.fits: dict[tuple[str, str], bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}
        self.cut = self._cutter()

    def _cutter(self) -> Callable[[str], list[str]]:
        """Cuts texts before marks, and between words and punctuation. Characters that
        share a piece with punctuation count as punctuation, so no piece is cut."""
        if any(MARK in piece.lstrip(MARK) for piece in self.ids):
            return lambda text: [text]
        apart, inner = set(punctuation + "\n"), [set(piece) - {MARK} for piece in self.ids if len(piece) > 1]
        while joined := set().union(*(chars for chars in inner if chars & apart)) - apart:
            apart |= joined
        marks = re.escape("".join(sorted(apart)))
        return re.compile(f"{MARK}*(?:[^{MARK}{marks}]+|[{marks}]+)|{MARK}+").findall

    def _encode_word(self, text: str) -> tuple[int, ...]:
        last = [""] * (len(text) + 1)
        fits = self.fits
        for end, (piece, size) in self.matches.iter(text):
            end += 1
            if last[end]:
                continue
            if before := last[end - size]:
                pair = before, piece
                if pair not in fits:
                    if len(fits) > MAX_WORDS:
                        self.fits = fits = dict(islice(fits.items(), MAX_WORDS // 2))
                    fits[pair] = self.merges.stay_apart(before, piece)
                if not fits[pair]:
                    continue
            last[end] = piece
        out, end = [], len(text)
        while end:
            if piece := last[end]:
                out.append(self.ids[piece])
                end -= len(piece)
            else:
                end -= 1
                out += [self.byte_ids[b] for b in reversed(text[end].encode())]
        return tuple(reversed(out))

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        words = self.cut(self.prefix + text.replace(" ", MARK))
        if len(self.known) > MAX_WORDS:
            self.known = dict(islice(self.known.items(), MAX_WORDS // 2))
        known, long = self.known, {}
        for word in set(words).difference(known):
            (known if len(word) <= MAX_WORD_CHARS else long)[word] = self._encode_word(word)
        if long:
            return list(chain.from_iterable(long.get(word) or known[word] for word in words))
        return list(chain.from_iterable(map(known.__getitem__, words)))

    def decode(self, ids: Iterable[int]) -> str:
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@cache
def piece_model(path: str) -> PieceModel:
    """One model for each worker process and file."""
    return PieceModel(path)


def encoded(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and the piece ids of each text, without begin and end ids.

    A null or empty text has no ids. Repeated rows are kept. The model file has to be
    readable under the same path on every executor.
    """
    def start():
        encode = piece_model(model_path).encode
        return lambda doc_id, text: [(doc_id, encode(text.decode("utf-8", "replace")))]

    return map_rows(docs.select("doc_id", utf8()), start, "doc_id long, ids array<int>")


def decoded(pieces: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and the text of each list of ``ids``; null ids give an empty text."""
    def start():
        decode = piece_model(model_path).decode
        return lambda doc_id, ids: [(doc_id, decode(ids or ()))]

    return map_rows(pieces.select("doc_id", "ids"), start, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Encodes each text, decodes the ids again and returns digests of both."""
    def start():
        model = piece_model(model_path)
        names = list(map(str, range(len(model.bytes_of))))

        def digests(doc_id, text):
            ids = model.encode(text.decode("utf-8", "replace"))
            yield (doc_id, len(ids), sha256(",".join(map(names.__getitem__, ids)).encode()).hexdigest(),
                   sha256(model.decode(ids).encode()).hexdigest())

        return digests

    return map_rows(docs.select("doc_id", utf8()), start,
                    "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
