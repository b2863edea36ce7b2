"""Finding benchmark items inside documents, small edits included.

An item of ``m`` characters that occurs with at most ``k`` edits shares at least
``m - q + 1 - k * q`` of its character q-grams with the place where it occurs,
all within ``k`` diagonals of each other (the q-gram lemma).  So the shared
q-grams of a document and an item are counted in overlapping bands of
diagonals, bands with too few are dropped, and a banded alignment confirms the
rest.

A document may hold only part of a long item.  Such items are also cut into
overlapping passages, and a passage counts like an item of its own length.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 8
EDIT_SHARE = 0.08
#: Length of the passages, which start every half length: any stretch of one and a half lengths holds a whole one.
PASSAGE = 100
#: Characters of benchmark text that are searched for at a time; a larger benchmark takes several passes.
BLOCK_CHARS = 4_000_000
#: Characters of documents that a task looks at in one go.
PIECE_CHARS = 2_000_000
_SLOTS = 22


def normalised(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split())


def _characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _grams(characters: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` characters that start at each place."""
    hashes = characters.astype(np.uint64) + np.uint64(1)
    width = 1
    while width < GRAM:
        factor = np.uint64(pow(0x9E3779B97F4A7C15, width, 2**64))
        hashes = hashes[:-width] * factor + hashes[width:] if len(hashes) > width else hashes[:0]
        width *= 2
    return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


class Items:
    """The q-grams of a block of benchmark items, ready for lookup."""

    def __init__(self, rows: list[tuple]):
        self.ids = [item for item, _ in rows]
        self.plain = [text for _, text in rows]
        self.texts = [_characters(text) for text in self.plain]
        self.lengths = np.array([len(t) for t in self.texts], np.int64)
        self.budgets = (self.lengths * EDIT_SHARE).astype(np.int64)
        short = np.minimum(self.lengths, PASSAGE)
        # A passage needs fewer q-grams than a whole item.
        self.needed = np.maximum(1, short - GRAM + 1 - GRAM * (short * EDIT_SHARE).astype(np.int64))
        self.grams = grams = [_grams(t) for t in self.texts]
        hashes = np.concatenate([*grams, np.empty(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        self.item = np.repeat(np.arange(len(rows)), [len(g) for g in grams])[order]
        self.place = np.concatenate([*(np.arange(len(g)) for g in grams), np.empty(0, np.int64)])[order]
        self.hashes, self.first, self.count = np.unique(hashes[order], return_index=True, return_counts=True)
        self.known = np.zeros(1 << _SLOTS, bool)
        self.known[self.hashes >> np.uint64(64 - _SLOTS)] = True
        self.width = int(self.budgets.max(initial=0)) + 1

    def candidates(self, characters: np.ndarray) -> np.ndarray:
        """(item, lowest diagonal) of every band with enough shared q-grams."""
        grams = _grams(characters)
        at = np.flatnonzero(self.known[grams >> np.uint64(64 - _SLOTS)])
        slot = np.searchsorted(self.hashes, grams[at])
        right = slot < len(self.hashes)
        right[right] = self.hashes[slot[right]] == grams[at[right]]
        at, slot = at[right], slot[right]
        repeats = self.count[slot]
        ends = np.cumsum(repeats)
        entry = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - repeats - self.first[slot], repeats)
        item = self.item[entry]
        # Bands are two widths wide and start every width, so any run of diagonals of one width lies in one band.
        band = (np.repeat(at, repeats) - self.place[entry] + int(self.lengths.max(initial=0))) // self.width
        rows = len(characters) // self.width + int(self.lengths.max(initial=0)) // self.width + 3
        band, shared = np.unique(np.concatenate([item * rows + band + 1, item * rows + band]), return_counts=True)
        item, band = band // rows, band % rows
        enough = shared >= self.needed[item]
        return np.stack([item[enough], (band[enough] - 1) * self.width - int(self.lengths.max(initial=0))], 1)


def align(item: np.ndarray, text: np.ndarray, lowest: int, highest: int) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a piece of ``text``, and where that piece ends.

    Only diagonals (place in text minus place in item) from ``lowest`` to ``highest`` count.
    """
    diagonals = np.arange(lowest, highest + 1)
    far = len(item) + len(text) + 1
    edits = np.where((diagonals >= 0) & (diagonals <= len(text)), 0, far)
    steps = np.arange(len(diagonals))
    padded = np.full(len(item) + len(diagonals) + 1, np.iinfo(np.int64).max, np.int64)
    low, high = max(0, lowest), min(len(text), lowest + len(padded))
    padded[low - lowest:max(low, high) - lowest] = text[low:max(low, high)]
    for i, character in enumerate(item):
        inside = (diagonals + i + 1 >= 0) & (diagonals + i + 1 <= len(text))
        both = edits + (padded[i:i + len(diagonals)] != character)
        dropped = np.append(edits[1:], far) + 1
        edits = np.where(inside, np.minimum(both, dropped), far)
        edits = np.minimum.accumulate(edits - steps) + steps
    best = int(edits.argmin())
    return int(edits[best]), lowest + best + len(item)


def _occurrence(plain: str, item: np.ndarray, text: str, characters: np.ndarray, first: int, last: int) -> tuple[int, int] | None:
    """Edits and end of the best occurrence that starts near places ``first`` to ``last``, if its edits are few enough."""
    first, last = max(first, -len(plain)), min(last, len(text))
    if first > last:
        return None
    exact = text.find(plain, max(first, 0), max(last, 0) + len(plain))
    if exact >= 0:
        return 0, exact + len(plain)
    budget = int(len(plain) * EDIT_SHARE)
    edits, end = align(item, characters, first, last)
    return (edits, end) if edits <= budget else None


def _search(items: Items, keys: list, texts: list[str]) -> Iterator[tuple]:
    """(key, item id, edits, end, whole) of the best occurrence of each item in each text."""
    gap = "\0" * (2 * GRAM)
    characters = _characters(gap.join(texts))
    starts = np.cumsum([0, *(len(t) + len(gap) for t in texts)])
    # Whole items come before passages, and then those with fewer edits.
    found: dict[tuple[int, int], tuple[bool, int, int]] = {}
    for item, band in items.candidates(characters).tolist():
        plain, budget = items.plain[item], int(items.budgets[item])
        low, high = band - budget, band + 2 * items.width + budget
        for which in range(max(0, np.searchsorted(starts, low, "right") - 1), np.searchsorted(starts, high + len(plain))):
            best = found.get((which, item), (True, len(plain), 0))
            if which >= len(texts) or best[:2] == (False, 0):
                continue
            start, text = int(starts[which]), texts[which]
            inside = characters[start:start + len(text)]
            near = inside[max(low - start - budget, 0):max(high - start + budget, 0) + len(plain)]
            # Of the item's q-grams, how many up to each place occur around here.
            shared = np.append(0, np.cumsum(np.isin(items.grams[item], _grams(near))))
            enough = lambda at, length: shared[at + length - GRAM + 1] - shared[at] >= length - GRAM + 1 - GRAM * int(length * EDIT_SHARE)
            whole = enough(0, len(plain)) and _occurrence(plain, items.texts[item], text, inside, low - start, high - start)
            if whole:
                best = min(best, (False, *whole))
            elif best[:2] > (True, 0) and len(plain) > PASSAGE:
                for at in [*range(0, len(plain) - PASSAGE, PASSAGE // 2), len(plain) - PASSAGE]:
                    part = enough(at, PASSAGE) and _occurrence(plain[at:at + PASSAGE], items.texts[item][at:at + PASSAGE], text, inside, low - start + at, high - start + at)
                    best = min(best, (True, *part)) if part else best
            if best[2]:
                found[which, item] = best
    for (which, item), (in_part, edits, end) in sorted(found.items()):
        yield keys[which], items.ids[item], edits, end, not in_part


def _search_short(items: list[tuple], keys: list, texts: list[str]) -> Iterator[tuple]:
    """The same for items too short for q-grams, which have to stand there exactly and between other words."""
    words = ahocorasick.Automaton()
    for item, text in items:
        words.add_word(text, (len(text), [*words.get(text, (0, []))[1], item]))
    words.make_automaton()
    for key, text in zip(keys, texts):
        seen = set()
        for last, (length, ids) in words.iter(text):
            start = last + 1 - length
            if not (text[max(0, start - 1):start].isalnum() or text[last + 1:last + 2].isalnum()):
                yield from ((key, item, 0, last + 1, True) for item in ids if item not in seen)
                seen.update(ids)


def _blocks(benchmark: DataFrame, shortest: int) -> Iterator[list[tuple]]:
    """The benchmark's items, streamed to the driver in blocks of bounded size."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").distinct().toLocalIterator():
        text = normalised(row.text)
        if len(text) >= max(1, shortest):
            block.append((row.item_id, text))
            size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, shortest: int = 1) -> DataFrame:
    """``doc_id``, ``item_id``, ``edits``, ``end_at`` and ``whole`` for each item that a document holds.

    An item counts as held if at most ``EDIT_SHARE`` of its characters are
    edited, or of those of one of its passages (then it is not ``whole``).
    ``end_at`` is where the best occurrence ends in the normalised text.  Items
    under 16 characters must occur exactly and not inside a longer word; those
    under ``shortest`` characters are left out.  Null and empty texts hold
    nothing.  Repeated rows give repeated results.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, edits int, end_at long, whole boolean"
    found = docs.sparkSession.createDataFrame([], schema)
    for rows in _blocks(benchmark, shortest):
        shared = docs.sparkSession.sparkContext.broadcast(rows)

        def search(batches, shared=shared):
            # Below this length the lemma promises no shared q-gram.
            items = Items([r for r in shared.value if len(r[1]) >= 2 * GRAM])
            short = [r for r in shared.value if len(r[1]) < 2 * GRAM]

            def look() -> None:
                out.extend(_search(items, keys, texts))
                if short:
                    out.extend(_search_short(short, keys, texts))

            for batch in batches:
                keys, texts, size, out = [], [], 0, []
                for key, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                    keys.append(key)
                    texts.append(normalised(text.as_py()))
                    size += len(texts[-1])
                    if size > PIECE_CHARS:
                        look()
                        keys, texts, size = [], [], 0
                look()
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["doc_id", "item_id", "edits", "end_at", "whole"]).cast(target)

        from pyspark.sql.pandas.types import to_arrow_schema
        target = to_arrow_schema(found.schema)
        found = found.unionByName(docs.where("text is not null").select("doc_id", "text").mapInArrow(search, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; their columns stay as they are.

    Items under 16 characters drop no document, as such strings occur by chance.
    Documents without doc_id or text stay.  Repeated rows stay or go together.
    """
    return docs.join(find_benchmark_items(docs, benchmark, shortest=2 * GRAM).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
