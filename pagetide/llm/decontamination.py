"""Benchmark passages in documents, edits included.

An item with at most ``k`` edits, cut into ``k + 1`` pieces, has at least one
piece untouched.  One automaton finds the pieces of all items in a single pass
over a text; around each hit, bit-parallel edit distance decides whether the
whole item is there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from pagetide.llm.working import keep_texts, share_package

#: Edits allowed, as a share of an item's characters.
ERROR_RATE = 0.08
#: Shorter items, such as "yes" or a number, don't tell that a text was copied.
LEAST_CHARS = 25
#: Characters of benchmark items that are searched for in one pass.
BLOCK_CHARS = 4_000_000

_BLANKS = "\t\n\v\f\r"

#: Length of the substrings counted before edits are.
GRAM = 5

PLACES = "start int, end int, edits int"
HIT_NAMES = ["doc_id", "item_id", "start", "end", "edits"]


def fold(text: str) -> str:
    """Lower case with plain spaces, character by character, so that positions
    stay those of the text."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    for blank in _BLANKS:
        lower = lower.replace(blank, " ")
    return lower


def _in_word(text: str, at: int) -> bool:
    """Whether a place lies between two characters of one word."""
    return 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()


class Needle:
    """An item to look for, with the bit masks of its characters."""

    def __init__(self, item_id: int, text: str, error_rate: float):
        self.item_id, self.text = item_id, text
        self.max_edits = int(len(text) * error_rate)
        self.masks = self._masks(text)
        self.reversed_masks = self._masks(text[::-1])
        self.grams = [text[i:i + GRAM] for i in range(len(text) - GRAM + 1)]
        #: Each edit touches at most GRAM of the item's grams.
        self.least_grams = len(self.grams) - self.max_edits * GRAM

    @staticmethod
    def _masks(text: str) -> dict[str, int]:
        masks: dict[str, int] = {}
        for i, c in enumerate(text):
            masks[c] = masks.get(c, 0) | 1 << i
        return masks

    def pieces(self) -> Iterator[tuple[int, str]]:
        n = self.max_edits + 1
        cuts = [len(self.text) * i // n for i in range(n + 1)]
        for start, end in zip(cuts, cuts[1:]):
            yield start, self.text[start:end]

    def _best_end(self, window: str, masks: dict[str, int], anchored: bool) -> tuple[int, int]:
        """Fewest edits between the item and a part of the window, and where
        that part ends.  An anchored part begins with the window."""
        size = len(self.text)
        full, top = (1 << size) - 1, 1 << (size - 1)
        plus, minus, edits = full, 0, size
        best = (size, 0)
        for at, c in enumerate(window, 1):
            equal = masks.get(c, 0)
            vertical = equal | minus
            horizontal = (((equal & plus) + plus) ^ plus) | equal
            up = minus | ~(horizontal | plus) & full
            down = plus & horizontal
            if up & top:
                edits += 1
            elif down & top:
                edits -= 1
            up = up << 1 | anchored
            plus = (down << 1 | ~(vertical | up)) & full
            minus = up & vertical & full
            if edits < best[0]:
                best = (edits, at)
        return best

    def locate(self, text: str, start: int, end: int) -> tuple[int, int, int] | None:
        """``start, end, edits`` of the best match within a stretch of text."""
        there = {text[i:i + GRAM] for i in range(start, end - GRAM + 1)}
        if sum(g in there for g in self.grams) < self.least_grams:
            return None
        edits, last = self._best_end(text[start:end], self.masks, False)
        if edits > self.max_edits or not last:
            return None
        end = start + last
        start = max(start, end - len(self.text) - self.max_edits)
        _, length = self._best_end(text[start:end][::-1], self.reversed_masks, True)
        start = end - length
        # An item too short for edits would be found within longer words.
        if not self.max_edits and (_in_word(text, start) or _in_word(text, end)):
            return None
        return start, end, edits


class Searcher:
    """Finds a block of items in texts."""

    def __init__(self, items: Iterable[tuple[int, str]], error_rate: float):
        self.needles = [Needle(i, t, error_rate) for i, t in items]
        self.automaton = ahocorasick.Automaton()
        where: dict[str, list[tuple[int, int]]] = {}
        for n, needle in enumerate(self.needles):
            for start, piece in needle.pieces():
                where.setdefault(piece, []).append((n, start + len(piece) - 1))
        for piece, places in where.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def search(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """``item_id, start, end, edits`` of every separate match of each item."""
        text = fold(text)
        begins: dict[int, set[int]] = {}
        for end, places in self.automaton.iter(text):
            for n, offset in places:
                begins.setdefault(n, set()).add(end - offset)
        for n, starts in begins.items():
            needle = self.needles[n]
            taken: list[tuple[int, int, int]] = []
            for s, e in self._stretches(needle, sorted(starts), len(text)):
                match = needle.locate(text, s, e)
                if match and taken and match[0] < taken[-1][1]:
                    # Neighbouring stretches overlap, and the better match counts.
                    taken[-1] = min(taken[-1], match, key=lambda m: (m[2], m[0]))
                elif match:
                    taken.append(match)
            for match in taken:
                yield needle.item_id, *match

    @staticmethod
    def _stretches(needle: Needle, starts: list[int], size: int) -> Iterator[tuple[int, int]]:
        """Parts of the text that can hold the item; close ones become one."""
        slack, length = needle.max_edits, len(needle.text)
        first = last = starts[0]
        for start in [*starts[1:], None]:
            if start is not None and start - last <= slack:
                last = start
                continue
            yield max(0, first - slack), min(size, last + length + slack)
            first = last = start


def item_blocks(benchmark: DataFrame, error_rate: float = ERROR_RATE,
                block_chars: int = BLOCK_CHARS) -> Iterator[Broadcast]:
    """Searchable items in broadcast blocks of bounded size.

    Items without text are left out; equal texts stay separate items.
    """
    context = benchmark.sparkSession.sparkContext
    block, chars = [], 0
    for row in benchmark.select("item_id", "text").where("trim(text) <> ''").toLocalIterator():
        text = fold(row.text.strip())
        if block and chars + len(text) > block_chars:
            yield context.broadcast((block, error_rate))
            block, chars = [], 0
        block.append((row.item_id, text))
        chars += len(text)
    if block:
        yield context.broadcast((block, error_rate))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame,
                            error_rate: float = ERROR_RATE) -> DataFrame:
    """Benchmark items found in documents: ``doc_id, item_id, start, end, edits``.

    One row per separate match; positions count code points.  Items too short to
    allow an edit are found as whole words only.  Repeated rows are each searched.
    Clean documents, and null or empty texts, have no rows.  A large benchmark is
    searched block by block, each against all documents.
    """
    spark = docs.sparkSession
    share_package(spark.sparkContext)
    ids = [df.schema[c].dataType for df, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    hits = f"doc_id {ids[0].simpleString()}, item_id {ids[1].simpleString()}, {PLACES}"
    types = [*map(to_arrow_type, ids), pa.int32(), pa.int32(), pa.int32()]
    found = spark.createDataFrame([], hits)
    for block in item_blocks(benchmark, error_rate):
        def search(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            searcher = Searcher(*block.value)
            for batch in batches:
                rows = [(doc.as_py(), *hit) for doc, text in zip(batch["doc_id"], batch["text"])
                        for hit in searcher.search(text.as_py())]
                columns = zip(*rows) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], names=HIT_NAMES)

        found = found.unionByName(docs.where(F.col("text") != "").select("doc_id", "text")
                                  .mapInArrow(search, hits))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame,
                      error_rate: float = ERROR_RATE,
                      least_chars: int = LEAST_CHARS) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Items of fewer than ``least_chars`` characters occur anywhere and don't count.
    """
    long_enough = benchmark.where(F.length(F.trim("text")) >= least_chars)
    for block in item_blocks(long_enough, error_rate):
        def start(block=block):
            searcher = Searcher(*block.value)
            return lambda text: next(searcher.search(text or ""), None) is None

        docs = keep_texts(docs, start)
    return docs
