"""SentencePiece BPE encoding from a table of prefixes, and decoding.

Among the pieces that end at a position exactly one can be the last token of
the text up to there: the one that the last token before it tolerates as a
neighbour.  An automaton lists the pieces that end at each position, a pair
test picks the right one, and the ids are read off backwards.  The work is
linear in the length of the text, with no queue of merges.

Words are looked up many at a time among those encoded last, which Arrow arrays
hold in little memory; only the others are encoded.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import groupby, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pagetide.llm.pieces import SPACE, model_bytes, split_units, vocabulary
from pagetide.llm.working import MAX_REMEMBERED_CHARS, share_package

#: A token that stands for one character outside the vocabulary.
UNKNOWN = -1

#: Pair tests remembered at a time.
MAX_PAIRS = 250_000

#: Words remembered with their ids.
MAX_WORDS = 300_000

#: Bytes of text, give or take a document, that are encoded at a time.
SLICE_BYTES = 2 << 20

IDS = pa.list_(pa.int32())


#: Bytes that form no character become one replacement character each.
codecs.register_error("each_byte", lambda e: ("\ufffd" * (e.end - e.start), e.end))


class Codec:
    def __init__(self, model: bytes):
        self.known = vocabulary(model)
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.known.ids.items():
            if piece == SPACE or not piece.startswith(SPACE * 2):
                self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.longest_run = max(len(p) for p in self.known.ids if not p.strip(SPACE))
        self.pairs: dict[int, bool] = {}
        #: Units and their ids, those used last in front.
        self.units, self.unit_ids = pa.array([], pa.string()), pa.array([], IDS)
        self.texts = [p.replace(SPACE, " ") for p in self.known.pieces]
        for byte, i in enumerate(self.known.byte_ids[:128]):
            self.texts[i] = chr(byte)
        #: Bytes of longer characters, whose text depends on their neighbours.
        self.high_bytes = {i: b for b, i in enumerate(self.known.byte_ids) if b >= 128}

    def _merge(self, symbols: list[str]) -> list[str]:
        """Plain BPE: merge the best-scored neighbours, leftmost first, to the end."""
        scores = self.known.scores
        while True:
            best = max(((scores[a + b], -i) for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
                        if a + b in scores), default=None)
            if best is None:
                return symbols
            i = -best[1]
            symbols = [*symbols[:i], symbols[i] + symbols[i + 1], *symbols[i + 2:]]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are when their characters are merged
        together."""
        if len(self.pairs) >= MAX_PAIRS:
            self.pairs.clear()
        a, b = self.known.pieces[left], self.known.pieces[right]
        answer = self.pairs[left << 32 | right] = (
            a + b not in self.known.scores and self._merge([*a, *b]) == [a, b])
        return answer

    def _encode_word(self, word: str) -> list[int]:
        """Ids of a word, ``UNKNOWN`` for characters outside the vocabulary."""
        lengths, last = [1] * len(word), [UNKNOWN] * len(word)
        known = self.pairs.get
        # At each end the automaton names the longest piece first.
        for end, (length, i) in self.automaton.iter(word):
            if last[end] != UNKNOWN:
                continue
            before = last[end - length] if length <= end else UNKNOWN
            if before != UNKNOWN:
                fits = known(before << 32 | i)
                if not (self._compatible(before, i) if fits is None else fits):
                    continue
            lengths[end], last[end] = length, i
        ids, at = [], len(word) - 1
        while at >= 0:
            ids.append(last[at])
            at -= lengths[at]
        return ids[::-1]

    def _encode_spaces(self, n: int) -> list[int]:
        """Ids of spaces that no word took in; long runs repeat the longest piece."""
        full, rest = divmod(n, self.longest_run)
        ids = self.known.ids
        return ([ids[SPACE * self.longest_run]] * full
                + [ids[p] for p in (self._merge([SPACE] * rest) if rest else [])])

    def _encode_unit(self, unit: str) -> tuple[int, ...]:
        word = unit.lstrip(" ")
        spaces = len(unit) - len(word)
        ids = self._encode_word(SPACE + word)
        if not spaces and ids[0] != self.known.ids[SPACE] and UNKNOWN not in ids:
            return tuple(ids)
        if ids[0] == self.known.ids[SPACE]:
            spaces, ids = spaces + 1, ids[1:]
        out = self._encode_spaces(spaces)
        at = len(SPACE + word) - sum(1 if i == UNKNOWN else len(self.known.pieces[i]) for i in ids)
        for i in ids:
            if i == UNKNOWN:
                out += [self.known.byte_ids[b] for b in (SPACE + word)[at].encode()]
                at += 1
            else:
                out.append(i)
                at += len(self.known.pieces[i])
        return tuple(out)

    def _remember(self, units: pa.Array, ids: pa.Array, used: np.ndarray) -> None:
        """Keep the units used now and, as far as there is room, those used before."""
        unused = np.ones(len(units), bool)
        unused[used] = False
        order = np.concatenate([used, np.flatnonzero(unused)])
        short = pc.less_equal(pc.utf8_length(units), MAX_REMEMBERED_CHARS)
        kept = order[short.to_numpy(zero_copy_only=False)[order]][:MAX_WORDS]
        self.units, self.unit_ids = units.take(pa.array(kept)), ids.take(pa.array(kept))

    def encode_all(self, texts: Sequence[str]) -> pa.ListArray:
        """The ids of each text."""
        split = [pa.array(split_units(t), pa.string()) for t in texts]
        found = pa.concat_arrays([self.units[:0], *split]).dictionary_encode()
        places = pc.index_in(found.dictionary, self.units)
        new = found.dictionary.filter(places.is_null())
        new_ids = pa.array([self._encode_unit(u) for u in new.to_pylist()], IDS)
        units = pa.concat_arrays([new, self.units])
        ids = pa.concat_arrays([new_ids, self.unit_ids])
        used = places.fill_null(0).to_numpy() + len(new)
        used[places.is_null().to_numpy(zero_copy_only=False)] = np.arange(len(new))
        self._remember(units, ids, used)
        by_unit = ids.take(pa.array(used[found.indices.to_numpy()]))
        ends = np.cumsum([0, *map(len, split)])
        return pa.ListArray.from_arrays(by_unit.offsets.take(pa.array(ends)), by_unit.values)

    def encode(self, text: str) -> list[int]:
        return self.encode_all([text])[0].as_py()

    def decode(self, ids: Sequence[int]) -> str:
        """The text of ids: pieces side by side, runs of byte tokens as UTF-8,
        without the space that encoding put in front."""
        if self.high_bytes.keys().isdisjoint(ids):
            text = "".join([self.texts[i] for i in ids])
        else:
            text = "".join(
                bytes(map(self.high_bytes.__getitem__, run)).decode(errors="each_byte") if high
                else "".join([self.texts[i] for i in run])
                for high, run in groupby(ids, self.high_bytes.__contains__))
        return text[1:] if ids and self.known.pieces[ids[0]].startswith(SPACE) else text


@lru_cache(maxsize=2)
def codec(model: bytes) -> Codec:
    return Codec(model)


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id, ids, decoded, exact``: the token ids of each text, the text they
    decode to, and whether it is the same.

    Ids are those of the SentencePiece library without begin or end marks.  A
    null or empty text has no ids and decodes to an empty text.  One row per
    input row.
    """
    context = docs.sparkSession.sparkContext
    share_package(context)
    model = context.broadcast(model_bytes(model_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model.value)
        for batch in batches:
            # Small results keep a worker's memory low.
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)) + 1
            for start, end in pairwise([0, *cuts.tolist(), len(batch)]):
                part = batch.slice(start, end - start)
                texts = [t.as_py() or "" for t in part["text"]]
                ids = own.encode_all(texts)
                decoded = [own.decode(i.values.to_numpy().tolist()) for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], ids, pa.array(decoded, pa.string()),
                     pa.array([d == t for d, t in zip(decoded, texts)], pa.bool_())],
                    names=["doc_id", "ids", "decoded", "exact"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {key}, ids array<int>, decoded string, exact boolean")
