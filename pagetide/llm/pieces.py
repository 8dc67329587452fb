"""A SentencePiece BPE vocabulary and how texts fall into independent units."""

from __future__ import annotations

import os
import re
from functools import cached_property, lru_cache

import sentencepiece

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"

_UNITS = re.compile(" *[^ ]+| +")


def model_bytes(path: str | None = None) -> bytes:
    """A model file; by default the one in the folder TOKENIZER_DIR names.

    The bytes travel to the tasks, so executors need no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def split_units(text: str) -> list[str]:
    """Units that are encoded alone: each word with the spaces before it.

    No piece goes on past a space that follows another character, so nothing
    merges across units.  The one space that begins every unit (for the first,
    the space that encoding puts in front) is left out.
    """
    if not text:
        return []
    text = text.replace(SPACE, " ")
    if "  " not in text and text[0] != " " and text[-1] != " ":
        return text.split(" ")
    return [unit[1:] for unit in _UNITS.findall(" " + text)]


class Vocabulary:
    """Pieces, ids and scores of a BPE model without text normalisation."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        self.pieces = [self.library.id_to_piece(i) for i in ids]
        self.is_byte = [self.library.is_byte(i) for i in ids]
        special = [self.library.is_control(i) or self.library.is_unknown(i) for i in ids]
        self.ids = {p: i for i, p in enumerate(self.pieces)
                    if not self.is_byte[i] and not special[i]}
        self.byte_ids = [i for i in ids if self.is_byte[i]]
        self.scores = {p: self.library.get_score(i) for p, i in self.ids.items()}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("pieces that go on past a space are not supported")

    @cached_property
    def whole_words(self) -> frozenset[str]:
        """Words that encode as one token, proven by encoding each of them."""
        words = [p[1:] for p in self.ids if p.startswith(SPACE) and len(p) > 1]
        encoded = self.library.encode(words)
        return frozenset(w for w, ids in zip(words, encoded)
                         if len(ids) == 1 and SPACE not in w)


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    """The vocabulary of a model, built once per Python process."""
    return Vocabulary(model)
