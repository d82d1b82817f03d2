"""Detect benchmark contamination with greedy string tiling, even when passages are reordered.

Documents are matched to benchmark items on seeds (short word n-grams). The seeds a pair shares
give an upper bound on the item's coverage, and only pairs that could reach the threshold are
tiled (Wise, 1993). The benchmark is indexed in bounded-size blocks that are shipped to the
executors, so corpus seeds are never shuffled.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    make_valid_utf8,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from rankdrift.llm.frames import (
    Texts,
    document_key,
    map_texts,
    packed,
    store,
    unpack_rows,
)
from rankdrift.llm.words import (
    GOLDEN_GAMMA,
    letters_and_digits,
    sizes_to_offsets,
    concat_ranges,
    split_words,
    window_hashes,
)

# Approximate number of benchmark characters indexed per block.
BLOCK_CHARS = 2**24
# Covering this many words counts as a match, regardless of the item's length.
MIN_WORDS = 13

_MATCHES_SCHEMA = """ARRAY<STRUCT<item_id: BIGINT, coverage: DOUBLE,
    tiles: ARRAY<STRUCT<start: BIGINT, end: BIGINT>>>>"""
_TILES_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_MATCH_ARROW_TYPE = pa.struct(
    {"item_id": pa.int64(), "coverage": pa.float64(), "tiles": _TILES_ARROW_TYPE}
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile: int = 4,
    min_coverage: float = 0.5,
    block_chars: int = BLOCK_CHARS,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Add ``matches`` (``benchmark`` items found across each full text) and ``contaminated``.

    ``benchmark`` has ``item_id`` and ``text``. Words are lowercased runs of letters and digits.
    The longest word sequence common to a document and an item becomes a tile, and this repeats on
    the remaining words down to a length of ``min_tile``. Ties are broken by earliest position in
    the item, then in the document. An item matches if tiles cover at least a ``min_coverage``
    fraction of its words, or at least ``min_words`` words. Each match has ``item_id``, ``coverage``
    and ``tiles`` (character ranges in the document). Matches are sorted by ``item_id``.

    Null or empty texts and items shorter than ``min_tile`` words never match. Duplicate items
    count once, null item ids are preserved, and every row of ``docs`` is returned.
    """
    items = benchmark.select(col("item_id").cast("long"), "text").where(
        col("text") != ""
    )
    total_chars = items.agg(F.sum(F.length("text"))).first()[0] or 1
    num_blocks = math.ceil(total_chars / block_chars)

    def match_block(block: int) -> Column:
        block_items = items.where(
            pmod(xxhash64("item_id", "text"), num_blocks) == block
        ).distinct()
        table = block_items.select(
            "item_id", make_valid_utf8("text").alias("text")
        ).toArrow()
        index = SeedIndex(
            *table.to_pydict().values(), min_tile, min_coverage, min_words
        )
        return map_texts(lambda: index.matches, _MATCHES_SCHEMA)

    # The first block is matched map-side. Only hits from additional blocks need a join.
    result = packed(docs, document=document_key(), matches=match_block(0))
    for block in range(1, num_blocks):
        hits = docs.select(
            document_key().alias("document"), match_block(block).alias("more")
        )
        hits = store(hits.where(size("more") > 0).distinct())
        merged = concat("matches", coalesce("more", array()))
        result = (
            result.join(hits, "document", "left")
            .withColumn("matches", merged)
            .drop("more")
        )
    return unpack_rows(
        result, matches=sort_array("matches"), contaminated=size("matches") > 0
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all input columns."""
    packed_docs = packed(docs, doc_id=col("doc_id"), text=col("text"))
    return unpack_rows(
        find_contamination(packed_docs, benchmark, **kwargs).where(~col("contaminated"))
    )


class SeedIndex:
    """Inverted index from each distinct seed to its starting word positions in a block of items."""

    def __init__(
        self,
        ids: list[int | None],
        texts: Texts,
        min_tile: int,
        min_coverage: float,
        min_words: float = math.inf,
    ):
        words = split_words(texts, letters_and_digits)
        self.ids, self.min_tile = ids, min_tile
        self.min_coverage = min_coverage
        self.min_words = min_words
        self.words = words.hashes()
        self.offsets = words.offsets
        positions = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - min_tile + 1, 0)
        )
        codes, seeds = pd.factorize(window_hashes(self.words, min_tile)[positions])
        self.seeds = pd.Index(seeds)
        self.places = positions[np.argsort(codes)].astype(np.int32)
        self.first_place = sizes_to_offsets(np.bincount(codes)).astype(np.int32)

    def matches(self, texts: Texts) -> pa.Array:
        """Return the matching benchmark items for each text."""
        words = split_words(texts, letters_and_digits)
        hashes = words.hashes()
        seed_ids = self.seeds.get_indexer(window_hashes(hashes, self.min_tile))
        hits = np.flatnonzero(seed_ids >= 0)
        hit_starts = np.searchsorted(hits, words.offsets[:-1])
        hit_ends = np.searchsorted(hits, words.offsets[1:] - self.min_tile, "right")
        results: list[list] = [[] for _ in texts]
        for text_idx in np.flatnonzero(hit_starts < hit_ends):
            text_slice = slice(*words.offsets[text_idx : text_idx + 2])
            starts, ends = words.start[text_slice], words.end[text_slice]
            for item_idx in self._candidates(
                seed_ids[hits[hit_starts[text_idx] : hit_ends[text_idx]]]
            ):
                item_words = self.words[
                    self.offsets[item_idx] : self.offsets[item_idx + 1]
                ]
                tiles = greedy_string_tiling(
                    item_words, hashes[text_slice], self.min_tile
                )
                covered = sum(length for _, _, length in tiles)
                if self._is_enough(covered, len(item_words)):
                    spans = sorted(
                        (starts[pos], ends[pos + length - 1])
                        for _, pos, length in tiles
                    )
                    results[text_idx].append(
                        (self.ids[item_idx], covered / len(item_words), spans)
                    )
        return pa.array(results, pa.list_(_MATCH_ARROW_TYPE))

    def _candidates(self, seed_ids: np.ndarray) -> np.ndarray:
        """Return indices of items whose seed coverage meets a threshold, counting overlaps once."""
        seed_ids = np.unique(seed_ids)
        starts = self.first_place[seed_ids]
        positions = np.sort(
            self.places[concat_ranges(starts, self.first_place[seed_ids + 1] - starts)]
        )
        covered = np.minimum(
            np.diff(positions, append=positions[-1] + self.min_tile), self.min_tile
        )
        item_indices = np.searchsorted(self.offsets, positions, "right") - 1
        items, group_starts = np.unique(item_indices, return_index=True)
        lengths = self.offsets[items + 1] - self.offsets[items]
        return items[self._is_enough(np.add.reduceat(covered, group_starts), lengths)]

    def _is_enough(
        self, covered: np.ndarray | int, length: np.ndarray | int
    ) -> np.ndarray | bool:
        return (covered / length >= self.min_coverage) | (covered >= self.min_words)


def greedy_string_tiling(
    item: np.ndarray, text: np.ndarray, min_tile: int
) -> list[tuple[int, int, int]]:
    """Return tiles as ``(item position, text position, length)`` tuples, longest first.

    Tile lengths never increase, so the previous length is tried first and a binary search finds
    the next one. Memory stays linear even when both sequences repeat a single word.
    """
    sequences = _TilingSequence(item), _TilingSequence(text)
    tiles, length = [], min(len(item), len(text))
    while length >= min_tile:
        if positions := _find_first_common_run(*sequences, length):
            for sequence, pos in zip(sequences, positions):
                sequence.mark(pos, length)
            tiles.append((*positions, length))
        elif _find_first_common_run(*sequences, min_tile):
            length, upper_bound = min_tile, length
            while upper_bound - length > 1:
                mid = (length + upper_bound) // 2
                if _find_first_common_run(*sequences, mid):
                    length = mid
                else:
                    upper_bound = mid
        else:
            break
    return tiles


class _TilingSequence:
    """Word hash sequence with Karp-Rabin prefix sums that tracks which words are already tiled."""

    def __init__(self, words: np.ndarray):
        inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
        self.words = words
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(
            words * np.full(len(words), GOLDEN_GAMMA).cumprod(), out=self._sums[1:]
        )
        self._unshift = np.full(len(words), inverse).cumprod()
        self._free_ahead = np.arange(len(words), 0, -1)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all unmarked runs of ``length`` words."""
        starts = np.flatnonzero(self._free_ahead >= length)
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._unshift[starts],
        )

    def mark(self, start: int, length: int) -> None:
        self._free_ahead[:start] = np.minimum(
            self._free_ahead[:start], np.arange(start, 0, -1)
        )
        self._free_ahead[start : start + length] = 0


def _find_first_common_run(
    item: _TilingSequence, text: _TilingSequence, length: int
) -> tuple[int, int] | None:
    (item_starts, item_hashes), (text_starts, text_hashes) = item.runs(
        length
    ), text.runs(length)
    is_shared = np.isin(item_hashes, text_hashes)
    for item_pos, run_hash in zip(
        item_starts[is_shared].tolist(), item_hashes[is_shared]
    ):
        for text_pos in text_starts[text_hashes == run_hash].tolist():
            if np.array_equal(
                item.words[item_pos : item_pos + length],
                text.words[text_pos : text_pos + length],
            ):
                return item_pos, text_pos
    return None
