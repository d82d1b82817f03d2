"""Clusters near-duplicate documents using SuperMinHash, LSH banding and exact verification."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from hashlib import blake2b
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    struct,
    zip_with,
)

from rankdrift.llm import groups
from rankdrift.llm.frames import (
    Texts,
    document_key,
    map_texts,
    packed,
    split_by_bloom_filter,
    store,
    unpack_rows,
)
from rankdrift.llm.words import (
    GOLDEN_GAMMA,
    between_blanks,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    split_words,
    window_hashes,
)
from rankdrift.operators.components import component_labels


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for shingling, LSH banding and the similarity threshold.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``percent``
    percent. A pair is a candidate if its signatures agree in any of ``bands`` bands of ``rows``
    values. The defaults miss fewer than one in 50,000 pairs at the threshold, and far fewer above.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    rows: int = 5

    def reached(self, overlap, size_a, size_b):
        """Return whether the Jaccard threshold is met. Sizes may be numbers or columns."""
        return 100 * overlap >= self.percent * (size_a + size_b - overlap)


def find_near_duplicates(
    docs: DataFrame, resemblance: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is split on ASCII whitespace and A to Z are lowercased. Each document is represented by
    the distinct shingles of its full text; a text shorter than one shingle counts as a single
    shingle. Null, empty and blank texts have no shingles and match nothing. Candidate pairs are
    verified against the actual shingles. ``component_id`` is the smallest id in the connected
    component, and ``kept`` is true if it equals the row's id. Duplicate rows get the same result.
    A null id is kept only if its component has no other id.
    """
    return _find_components(docs, resemblance).select(
        "document.doc_id",
        "n_shingles",
        col("keeper.doc_id").alias("component_id"),
        col("document.doc_id").eqNullSafe(col("keeper.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, resemblance: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return one full input row per component, from those :func:`find_near_duplicates` keeps."""
    is_canonical = (col("document") == col("keeper")).alias("stays")
    key_counts = (
        _find_components(docs, resemblance).groupBy("document", is_canonical).count()
    )
    duplicate_keys = store(key_counts.filter(~col("stays") | (col("count") > 1)))
    candidates, passthrough = split_by_bloom_filter(
        packed(docs, document=document_key()), duplicate_keys
    )
    retained = candidates.join(duplicate_keys.filter(~col("stays")), "document", "anti")
    return unpack_rows(passthrough.unionByName(retained.dropDuplicates(["document"])))


def shingle_sets(texts: Texts, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words = split_words(texts, between_blanks, split_unspaced=False)
    hashes = words.hashes()
    windows = window_hashes(hashes, width)
    sets = []
    for start, end in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if end - start >= width:
            shingles = np.sort(windows[start : end - width + 1])
            sets.append(
                np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))
            )
        else:
            sets.append(window_hashes(hashes[start:end], max(end - start, 1)))
    return sets


def superminhash(sets: list[np.ndarray], n_slots: int) -> np.ndarray:
    """Compute a signature of ``n_slots`` values for each set of hashes (Ertl, 2017).

    Each element seeds a permutation of the slots and generates a value between j and j + 1 for the
    slot at rank j. Each slot keeps its minimum. Because one element cannot rank first in several
    slots, the fraction of equal slots estimates Jaccard similarity with lower variance than plain
    MinHash. All elements are processed rank by rank, and a set stops early once every slot is
    filled, since later ranks only produce larger values. Values are fixed-point numbers with the
    rank in the upper 32 bits.
    """
    empty = np.iinfo(np.uint64).max
    shift = np.uint64(32)
    sizes = np.array([len(elements) for elements in sets])
    starts = sizes_to_offsets(sizes)[:-1]
    seeds = np.concatenate(sets)
    signatures = np.full((len(sets), n_slots), empty)
    active_sets = np.flatnonzero(sizes)
    for rank, step in enumerate(
        np.arange(1, n_slots + 1, dtype=np.uint64) * GOLDEN_GAMMA
    ):
        if not len(active_sets):
            break
        elements = concat_ranges(starts[active_sets], sizes[active_sets])
        random_bits = mix64(seeds[elements] + step)
        slot = rank + (
            ((random_bits >> shift) * np.uint64(n_slots - rank)) >> shift
        ).view(np.int64)
        if rank:
            swap_index = elements * n_slots + slot
            slot, permutations[swap_index] = (
                permutations[swap_index],
                permutations[elements * n_slots + rank],
            )
        values = random_bits.astype(np.uint32) + np.array([rank << 32], np.uint64)
        target = np.repeat(active_sets * n_slots, sizes[active_sets]) + slot
        np.minimum.at(signatures.reshape(-1), target, values)
        active_sets = active_sets[signatures[active_sets].max(axis=1) == empty]
        if not rank:
            # Large sets finish at rank 0, so allocate permutations only for the remaining small ones.
            remaining = concat_ranges(starts[active_sets], sizes[active_sets])
            seeds, starts[active_sets] = (
                seeds[remaining],
                sizes_to_offsets(sizes[active_sets])[:-1],
            )
            permutations = np.tile(
                np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), len(remaining)
            )
            permutations[np.arange(len(remaining)) * n_slots + slot[remaining]] = 0
    return signatures


def _find_components(docs: DataFrame, resemblance: MinHashConfig) -> DataFrame:
    """Return each row's ``document`` key, ``n_shingles`` and canonical document key (``keeper``)."""
    sketch = map_texts(
        lambda: partial(_compute_sketches, resemblance),
        "n_shingles BIGINT, digest BINARY, buckets ARRAY<BIGINT>",
    )
    sketched = docs.select(document_key().alias("document"), sketch.alias("sketch"))
    sketches = store(sketched.select("document", "sketch.*"))
    # Collapse all documents with identical shingle sets into a single graph node.
    distinct_sets = store(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            _min_document_key("document").alias("document"),
            first("buckets").alias("buckets"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    buckets = groups.find_shared_buckets(
        distinct_sets.select(explode("buckets").alias("bucket"), "node")
    )
    candidates = store(
        distinct_sets.join(buckets, "node", "semi").select("document", "node")
    )
    prefiltered, _ = split_by_bloom_filter(
        docs.select(document_key().alias("document"), "text"), candidates
    )
    texts = store(
        prefiltered.join(candidates, "document")
        .dropDuplicates(["document"])
        .drop("document")
    )
    labels = groups.cluster_candidates(
        buckets,
        confirm=partial(_verify_pairs, texts, resemblance),
        describe=partial(_summarize_shingle_sets, texts, resemblance),
        may_link=partial(_may_meet_threshold, resemblance),
        components=component_labels,
    )
    clustered = store(
        distinct_sets.join(labels, "node").select("digest", "document", "component")
    )
    canonical_keys = store(
        clustered.groupBy("component").agg(
            _min_document_key("document").alias("keeper")
        )
    )
    canonical_by_digest = store(
        distinct_sets.select("digest", col("document").alias("own"))
        .join(clustered.join(canonical_keys, "component"), "digest", "left")
        .select("digest", coalesce("keeper", "own").alias("keeper"))
    )
    return sketches.join(canonical_by_digest, "digest", "left").select(
        "document", "n_shingles", coalesce("keeper", "document").alias("keeper")
    )


def _min_document_key(key_col: str) -> Column:
    return min_by(key_col, struct(isnull(col(key_col).doc_id), key_col))


def _compute_sketches(resemblance: MinHashConfig, texts: Texts) -> pa.Array:
    sets = shingle_sets(texts, resemblance.shingle_words)
    bands, rows = resemblance.bands, resemblance.rows
    salts = np.arange(bands * rows, dtype=np.uint64) * GOLDEN_GAMMA
    buckets = (
        mix64(superminhash(sets, bands * rows) + salts).reshape(-1, rows).sum(axis=1)
    )
    return pa.StructArray.from_arrays(
        [
            pa.array([len(shingles) for shingles in sets]),
            pa.array([blake2b(shingles, digest_size=16).digest() for shingles in sets]),
            pa.ListArray.from_arrays(
                np.arange(len(sets) + 1) * bands, buckets.view(np.int64)
            ),
        ],
        ["n_shingles", "digest", "buckets"],
    )


def _verify_pairs(
    texts: DataFrame, resemblance: MinHashConfig, pairs: DataFrame
) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold, comparing actual shingles, not hashes."""

    def extract_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[n:] for n in range(min(resemblance.shingle_words, len(words)))))
        )

    @arrow_udf("boolean")
    def is_similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        cached_shingles = lru_cache(maxsize=4)(extract_shingles)
        for left, right in batches:
            sets = (
                (cached_shingles(a.as_py()), cached_shingles(b.as_py()))
                for a, b in zip(left, right)
            )
            yield pa.array(
                [resemblance.reached(len(a & b), len(a), len(b)) for a, b in sets]
            )

    text_pairs = groups.with_pair_values(
        pairs, texts.select("node", col("text").cast("binary"))
    )
    return text_pairs.filter(is_similar.asNondeterministic()("of_a", "of_b")).select(
        "a", "b"
    )


def _summarize_shingle_sets(
    texts: DataFrame, resemblance: MinHashConfig, nodes: DataFrame
) -> DataFrame:
    """Return each set's ``size``, ``parity`` bitmap and ``shared`` shingle count.

    ``shared`` counts the shingles that also occur in other components, so it is an upper bound on
    the overlap with any set in them. This prunes documents that share a bucket only because they
    quote the same passage, before they are paired.
    """

    def compute_features(chunk: Texts) -> pa.Array:
        sets = shingle_sets(chunk, resemblance.shingle_words)
        columns = {
            "set": [hashes.view(np.int64) for hashes in sets],
            "parity": map(_parity_bitmap, sets),
        }
        arrays = [
            pa.array(list(values), pa.list_(pa.int64())) for values in columns.values()
        ]
        return pa.StructArray.from_arrays(arrays, list(columns))

    features = map_texts(
        lambda: compute_features, "set ARRAY<BIGINT>, parity ARRAY<BIGINT>"
    ).alias("lists")
    sets = store(nodes.join(texts, "node").select("node", "component", features))
    shingles = sets.select("node", "component", explode("lists.set").alias("shingle"))
    spans_components = (F.min("component") != F.max("component")).alias("spread")
    shared_shingles = store(
        shingles.groupBy("shingle").agg(spans_components).filter("spread")
    )
    size = F.size("lists.set").cast("long").alias("size")
    shared_count = col("shared")
    return (
        shingles.join(shared_shingles, "shingle", "semi")
        .groupBy("node")
        .agg(count("*").alias("shared"))
        .join(sets.select("node", size, "lists.parity"), "node")
        .filter(resemblance.reached(shared_count, col("size"), shared_count))
        .select("node", struct("size", shared_count, "parity").alias("summary"))
    )


def _parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build a power-of-two-sized bitmap with at least four bits per shingle; each toggles one bit."""
    n_bits = max(64, 2 ** (4 * len(shingles)).bit_length())
    counts = np.bincount(
        (shingles % np.uint64(n_bits)).view(np.int64), minlength=n_bits
    )
    return np.packbits(counts % 2).view(np.int64)


def _may_meet_threshold(resemblance: MinHashConfig, a: Column, b: Column) -> Column:
    """Return whether two sets could meet the Jaccard threshold, with no false negatives.

    ``a`` and ``b`` are summaries from :func:`_summarize_shingle_sets`. Each bit that differs between
    their bitmaps implies a shingle found in only one set (Sandes et al., 2017). The wider bitmap is
    XOR-folded to the width of the narrower one.
    """
    width = least(F.size(a.parity), F.size(b.parity))
    bitmaps = concat(a.parity, b.parity)
    folded = aggregate(
        sequence(width + 1, F.size(bitmaps), width),
        F.slice(bitmaps, 1, width),
        lambda acc, start: zip_with(acc, F.slice(bitmaps, start, width), _bitwise_xor),
    )
    hamming_distance = aggregate(
        folded, lit(0), lambda acc, word: acc + bit_count(word)
    )
    overlap_bounds = least(a.shared, b.shared), (a.size + b.size - hamming_distance) / 2
    return and_(
        *(resemblance.reached(overlap, a.size, b.size) for overlap in overlap_bounds)
    )


def _bitwise_xor(left: Column, right: Column) -> Column:
    return left.bitwiseXOR(right)
