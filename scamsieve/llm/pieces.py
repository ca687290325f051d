"""SentencePiece BPE: texts to the ids of a given model, and ids back to text.

Merges are never replayed over a text. The encoding of a prefix of a word ends in one certain
piece, so a table of that piece for each prefix holds the whole encoding, and the ids are read
off it from the end. The table is filled from left to right: an automaton finds the pieces that
end at a place, and of these the right one is the one that can follow the piece before it, which
means that the two, encoded together, stay these two. That test depends on the two pieces alone
and is kept. Characters that no piece holds become the ids of their bytes.
"""

from __future__ import annotations

import codecs
import os
import re
from functools import lru_cache, partial
from itertools import groupby

import ahocorasick
import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scamsieve.llm import tables
from scamsieve.llm.coding import with_ids

MODEL_FILE = "piece_bpe_32k.model"
KEPT_WORDS = 200_000
LONGEST_KEPT = 60
SPACE = "▁"  # what stands for a blank in a model's pieces
UNKNOWN = " ⁇ ".encode()  # what the unknown id decodes to

codecs.register_error("each byte", lambda error: ("\ufffd" * (error.end - error.start), error.end))


class Codec:
    """Encodes with begin and end ids, and decodes, by one model.

    The model is a BPE model that leaves characters as they are, puts a blank before each text,
    and has an id for each byte; another kind of model is an error.
    """

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(len(library))
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(library.is_byte, self.byte_ids)) or library.normalize(" ﬁ  Ａ ") != "▁▁ﬁ▁▁Ａ▁":
            raise ValueError("not a model with byte pieces that leaves characters as they are")
        special = lambda i: library.is_control(i) or library.is_unknown(i) or library.is_unused(i) or library.is_byte(i)
        names = {i: library.id_to_piece(i).replace(SPACE, " ") for i in every if not special(i)}
        self.scores = {name: library.get_score(i) for i, name in names.items()}
        self.packed = {name: i.to_bytes(4, "little") for i, name in names.items()}
        self.begin, self.end = (i.to_bytes(4, "little") for i in (library.bos_id(), library.eos_id()))
        for letter in set("".join(self.scores)) - self.scores.keys():  # in pieces, but not one itself
            self.packed[letter] = self._bytes_of(letter)
        self.automaton = ahocorasick.Automaton()
        for name in self.packed:
            self.automaton.add_word(name, name)
        self.automaton.make_automaton()
        # No piece holds a blank after another character, so that words can be encoded one by one.
        apart = not any(" " in name.lstrip(" ") for name in self.scores)
        self.split = re.compile(" +[^ ]*" if apart else "(?s:.+)")
        self.together: dict[tuple[str, str], bool] = {}
        self.words = _Words(self)

        surfaces = {i: name.encode() for i, name in names.items()} | {library.unk_id(): UNKNOWN}
        surfaces.update((i, bytes((b,))) for b, i in enumerate(self.byte_ids))
        self.surfaces = [surfaces.get(i, b"") for i in every]
        # At the start of a text a piece loses the blank that encoding puts there; the id of a blank's byte does not.
        self.openings = {i: name.removeprefix(" ").encode() for i, name in names.items() if name.startswith(" ")}

    def _bytes_of(self, letter: str) -> bytes:
        return b"".join(self.byte_ids[b].to_bytes(4, "little") for b in letter.encode())

    def stay_two(self, left: str, right: str) -> bool:
        """Whether two pieces side by side are their own encoding: by replaying their merges."""
        symbols = [*left, *right]
        while True:
            joined = [self.scores.get(a + b, -np.inf) for a, b in zip(symbols, symbols[1:])]
            best = max(joined, default=-np.inf)
            if best == -np.inf:
                return symbols == [left, right]
            k = joined.index(best)
            symbols[k : k + 2] = [symbols[k] + symbols[k + 1]]

    def encode_word(self, word: str) -> bytes:
        """Packed ids, by the table of the last piece of each prefix."""
        last: list[str | None] = [None] * (len(word) + 1)
        together = self.together
        for end, piece in self.automaton.iter(word):
            end += 1
            if last[end] is None:
                before = last[end - len(piece)]
                if before is None:  # the start, or a character that no piece holds
                    last[end] = piece
                    continue
                fits = together.get((before, piece))
                if fits is None:
                    fits = together[before, piece] = self.stay_two(before, piece)
                if fits:
                    last[end] = piece
        ids, at = [], len(word)
        while at:
            piece = last[at]
            ids.append(self._bytes_of(word[at - 1]) if piece is None else self.packed[piece])
            at -= len(piece or " ")
        return b"".join(reversed(ids))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, packed, with the begin and end ids."""
        found = []
        for text in texts:
            words = self.split.findall(" " + text.replace(SPACE, " ")) if text else []
            found.append(b"".join([self.begin, *map(self.words.__getitem__, words), self.end]))
            if len(self.words) > KEPT_WORDS:
                self.words.clear()
        return found

    def decode(self, ids: bytes) -> bytes:
        """The text in UTF-8; each byte that is not part of a character becomes U+FFFD."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        found = [*map(self.surfaces.__getitem__, numbers)]
        first = next((k for k, surface in enumerate(found) if surface), None)
        if first is not None:
            found[first] = self.openings.get(numbers[first], found[first])
        runs = (b"".join(run) for shown, run in groupby(found, bool) if shown)  # no character spans a begin or end id
        return b"".join([run.decode(errors="each byte").encode() for run in runs])


class _Words(dict):
    """Packed ids of the words met so far."""

    def __init__(self, codec: Codec):
        self.codec = codec

    def __missing__(self, word: str) -> bytes:
        ids = self.codec.encode_word(word)
        if len(word) <= LONGEST_KEPT:
            self[word] = ids
        return ids


@lru_cache(maxsize=2)
def _codec(model: bytes) -> Codec:
    return Codec(model)


def read_model(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """A model file's content; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def with_piece_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, number of ids, and digests of the ids and of the text they decode to.

    A null text counts as empty and has the begin and end ids alone. Repeated rows stay, and
    other columns are left out, whatever their names.
    """
    return with_ids(docs, ["doc_id"], partial(_codec, model), decoded=True).select(
        "doc_id",
        F.expr("cast(length(ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, with digests of both."""
    return with_piece_digests(tables.read(spark, folder, "documents"), read_model())
