"""Removes duplicate and near-duplicate lines from a corpus, using only built-in Spark functions."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_position,
    array_size,
    bit_count,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    levenshtein,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from rankdrift.functions import evaluate_once, let_bind
from rankdrift.llm import groups
from rankdrift.llm.anchors import (
    NUM_ANCHORS,
    band_bucket,
    trigram_anchors,
    word_pair_anchors,
)
from rankdrift.llm.frames import (
    document_key,
    packed,
    split_by_bloom_filter,
    store,
    unpack_rows,
)
from rankdrift.llm.simhash import block_masks, with_simhash, word_positions

# Letters, marks and digits. The first class matches letters and decimal digits in a single check.
_WORD_PATTERN = r"[\p{LD}[\p{M}\p{N}]]+"
# How far the greedy alignment of two lines looks ahead for the next word.
_LOOKAHEAD_WORDS = 8
# Characters counted individually for the edit distance lower bound; all others share one count.
_COUNTED_CHARS = " abcdefghijklmnopqrstuvwxyz"
# Up to this length a few edits can change most words, so character trigrams are indexed too.
_SHORT_LINE_CHARS = 64
# SimHashes differ by about 32 bits for unrelated lines, and by about 6 when 10% of words change.
_UNRELATED_BITS = 20
# Number of hash tables shuffled per pass, which bounds the disk usage of the candidate search.
_TABLES_PER_PASS = 8
# From this length on, the exact edit distance costs far more than its upper bound in both directions.
_LONG_LINE_CHARS = 1_000

# The two halves of a short line's parity bitmap, in which each character bigram flips one bit.
_PARITY_COLUMNS = ("parity0", "parity1")
# An edit removes at most two bigrams and adds at most two.
_FLIPS_PER_EDIT = 4

# Looks up a column by name for one of the two lines being compared.
ColumnGetter = Callable[[str], Column]


def dedup_lines(
    docs: DataFrame, max_distance: int = 3, min_similarity: float = 0.9
) -> DataFrame:
    """Keep the first occurrence, by ``doc_id`` and line number, in each cluster of similar lines.

    Lines are split on line feeds and normalized for comparison: lowercased, with one space for
    each run of characters other than letters, marks and digits. Two lines match if their edit
    similarity, which is one minus the Levenshtein distance over the longer length, is at least
    ``min_similarity``. A cluster is a connected component of matches, within and across documents.

    All lines whose SimHashes differ in at most ``max_distance`` bits are compared. Other matches
    are found through :mod:`~rankdrift.llm.anchors`, which are tuned for a similarity of 0.9.
    They miss a few matches by chance, and more when small edits affect many words of a long line.

    Every input row is returned, with ``text`` reduced to its retained lines in their original form,
    plus ``n_lines`` (the original count) and ``n_removed``. Lines without a letter or digit are
    always kept. A null text stays null and has no lines; an empty text has one. Rows with the same
    ID and text are treated as one document and get the same result. Null IDs sort first, and a hash
    of the text breaks ties between equal IDs. Lines are compared in full, regardless of length.
    """
    occurrences = store(_extract_line_occurrences(docs))
    lines = store(
        occurrences.groupBy("line_hash", "simhash", "chars", "short", "anchors")
        .agg(F.min("place").alias("first"), F.count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    exact_duplicates = lines.filter(col("copies") > 1).select(
        "line_hash", "simhash", "first"
    )
    near_duplicates = _find_near_duplicate_lines(
        docs, lines, max_distance, min_similarity
    )
    # Near-duplicates get a null ``first``, so all of their occurrences are removed.
    duplicates = exact_duplicates.unionByName(near_duplicates, allowMissingColumns=True)
    removals = store(
        occurrences.join(duplicates, ["line_hash", "simhash"])
        .filter(~col("place").eqNullSafe(col("first")))
        .groupBy("place.document")
        .agg(collect_set("place.number").alias("removed"))
    )
    return _remove_lines(packed(docs, document=document_key()), removals)


def has_word(text: Column) -> Column:
    """Check whether a text contains a letter, a mark or a digit."""
    return text.rlike(_WORD_PATTERN)


def are_similar(
    line: Column, other: Column, min_similarity: float, min_bound_chars: int = 0
) -> Column:
    """Check whether two lines are within the edit distance that ``min_similarity`` allows.

    The common prefix and suffix don't affect the distance, so they are trimmed first. If at least
    ``min_bound_chars`` characters remain, :func:`edit_distance_upper_bound` is tried before the
    exact distance.
    """
    max_length = greatest(F.length(line), F.length(other))
    max_edits = floor(F.round(max_length * (1 - min_similarity), 6)).cast("int")

    def passes_upper_bound(a: Column, b: Column, threshold: Column) -> Column:
        word_arrays = struct(split(a, " ").alias("a"), split(b, " ").alias("b"))
        # Scoring gaps up to this length exactly never costs more in total than the full distance.
        return (
            let_bind(
                word_arrays,
                lambda words: edit_distance_upper_bound(
                    words.a, words.b, 2 * threshold
                ),
            )
            <= threshold
        )

    def is_within_distance(a: Column, b: Column, threshold: Column) -> Column:
        length = greatest(F.length(a), F.length(b))
        return (
            (length <= threshold)
            | ((length >= min_bound_chars) & passes_upper_bound(a, b, threshold))
            | ((length >= _LONG_LINE_CHARS) & passes_upper_bound(b, a, threshold))
            | (call_function("levenshtein", a, b, threshold) >= 0)
        )

    line_pair = struct(line.alias("a"), other.alias("b"))
    without_prefix = let_bind(
        line_pair, lambda pair: _trim_common_affix(pair, F.left, F.right)
    )
    trimmed = let_bind(
        without_prefix, lambda pair: _trim_common_affix(pair, F.right, F.left)
    )
    return let_bind(
        trimmed,
        lambda pair: let_bind(max_edits, partial(is_within_distance, pair.a, pair.b)),
    )


def edit_distance_upper_bound(
    words: Column, other_words: Column, max_exact_chars: Column | int = 0
) -> Column:
    """Return an upper bound on the edit distance between two word arrays, each joined by spaces.

    The words are aligned greedily. A gap between matches costs the length of its longer side, or
    the exact distance between its sides if neither exceeds ``max_exact_chars``. This confirms almost
    all near-duplicates in roughly linear time, whereas the exact distance takes quadratic time.
    """

    def make_state(
        start: Column, gap: Column, other_start: Column, cost: Column
    ) -> Column:
        # Still unmatched: ``gap`` words from ``start``, and ``other_words`` from index ``place`` on.
        fields = {"start": start, "gap": gap, "place": other_start, "cost": cost}
        return struct(*(value.alias(name) for name, value in fields.items()))

    def join_words(tokens: Column, start: Column, count: Column) -> Column:
        return concat_ws(" ", F.slice(tokens, start, count), lit(""))

    def gap_cost(sides: Column) -> Column:
        length = greatest(F.length(sides[0]), F.length(sides[1]))
        return when(
            length <= max_exact_chars, levenshtein(sides[0], sides[1])
        ).otherwise(length)

    def add_gap_cost(acc: Column, num_skipped: Column) -> Column:
        sides = array(
            join_words(words, acc.start, acc.gap),
            join_words(other_words, acc.place, num_skipped),
        )
        return acc.cost + let_bind(sides, gap_cost)

    def align(acc: Column, word: Column) -> Column:
        match_pos = array_position(
            F.slice(other_words, acc.place, _LOOKAHEAD_WORDS), word
        ).cast("int")
        is_direct_match = (acc.gap == 0) & (
            try_element_at(other_words, acc.place) == word
        )
        start = acc.start + acc.gap + 1
        other_start = acc.place + match_pos
        # A single shared word is not enough evidence to shift the alignment.
        next_matches = try_element_at(words, start).eqNullSafe(
            try_element_at(other_words, other_start)
        )
        is_lookahead_match = (match_pos > 0) & (
            (match_pos == acc.gap + 1) | next_matches
        )
        return (
            when(
                is_direct_match,
                make_state(acc.start + 1, lit(0), acc.place + 1, acc.cost),
            )
            .when(
                is_lookahead_match,
                make_state(
                    start, lit(0), other_start, add_gap_cost(acc, match_pos - 1)
                ),
            )
            .otherwise(make_state(acc.start, acc.gap + 1, acc.place, acc.cost))
        )

    initial = make_state(lit(1), lit(0), lit(1), lit(0))
    return aggregate(
        words,
        initial,
        align,
        lambda acc: add_gap_cost(acc, size(other_words) + 1 - acc.place),
    )


def letter_counts(text: Column) -> Column:
    """Count the spaces, each letter from a to z, and all other characters combined."""

    def append_other_count(counts: Column) -> Column:
        other_count = aggregate(counts, F.length(text), lambda acc, count: acc - count)
        return array_append(counts, other_count)

    char_counts = (
        octet_length(text) - octet_length(replace(text, lit(c))) for c in _COUNTED_CHARS
    )
    return let_bind(array(*char_counts), append_other_count)


def edit_distance_lower_bound(counts: Column, other_counts: Column) -> Column:
    """Return a lower bound on the edit distance between two texts from their :func:`letter_counts`.

    An edit removes at most one surplus character and adds at most one missing character.
    """

    def count_surplus(left: Column, right: Column) -> Column:
        surpluses = zip_with(left, right, lambda a, b: greatest(a - b, lit(0)))
        return aggregate(surpluses, lit(0), lambda acc, count: acc + count)

    return greatest(
        count_surplus(counts, other_counts), count_surplus(other_counts, counts)
    )


def _words(line: Column | str) -> Column:
    return regexp_extract_all(lower(line), lit(_WORD_PATTERN), 0)


def _extract_line_occurrences(docs: DataFrame) -> DataFrame:
    """Return one row per line that contains words, with its location in ``place``.

    ``line_hash`` and ``simhash`` together identify the line's content. ``chars`` is the length of
    the normalized text, and ``short`` is that text, or null for long lines.
    """
    normalized = array_join("words", " ")
    lines = (
        docs.select(document_key().alias("document"), "text")
        .select("document.*", "text")
        .select(
            "doc_id",
            "text_hash",
            posexplode(split("text", "\n")).alias("number", "line"),
        )
        .withColumn("words", evaluate_once(_words("line")))
        .filter(size("words") > 0)
        .withColumns({"line_hash": xxhash64("words"), "chars": F.length(normalized)})
        .withColumn("short", when(col("chars") <= _SHORT_LINE_CHARS, normalized))
    )
    location = struct(struct("doc_id", "text_hash").alias("document"), "number")
    line_cols = ["line_hash", "chars", "short"]
    anchors = word_pair_anchors(col("words"), word_positions())
    hashed = with_simhash(
        lines, *line_cols, "doc_id", "text_hash", "number", anchors=anchors
    )
    return hashed.select(location.alias("place"), *line_cols, "simhash", "anchors")


def _find_near_duplicate_lines(
    docs: DataFrame, lines: DataFrame, max_distance: int, min_similarity: float
) -> DataFrame:
    """Return ``line_hash`` and ``simhash`` for each distinct line that is not first in its cluster."""

    def max_edits(a: ColumnGetter, b: ColumnGetter) -> Column:
        # Never underestimates the allowed edits, and is far cheaper than decimal rounding.
        return (greatest(a("chars"), b("chars")) * (1 - min_similarity) + 1e-6).cast(
            "int"
        )

    def is_simhash_close(
        a: ColumnGetter, b: ColumnGetter, max_bits: int = max_distance
    ) -> Column:
        return _hamming_distance(a, b, "simhash") <= max_bits

    def passes_prefilter(
        a: ColumnGetter, b: ColumnGetter, short_check: Column | bool = True
    ) -> Column:
        is_related = is_simhash_close(a, b, max(max_distance, _UNRELATED_BITS - 1))
        both_short = greatest(a("chars"), b("chars")) <= _SHORT_LINE_CHARS
        has_similar_length = F.abs(a("chars") - b("chars")) <= max_edits(a, b)
        return has_similar_length & when(both_short, short_check).otherwise(is_related)

    def is_candidate_pair(a: ColumnGetter, b: ColumnGetter) -> Column:
        flips = sum(_hamming_distance(a, b, name) for name in _PARITY_COLUMNS)
        within_distance = (
            call_function("levenshtein", a("short"), b("short"), max_edits(a, b)) >= 0
        )
        return passes_prefilter(
            a, b, (flips <= _FLIPS_PER_EDIT * max_edits(a, b)) & within_distance
        )

    def summaries_may_match(a: Column, b: Column) -> Column:
        return passes_prefilter(a.getField, b.getField)

    masks = [
        lit(mask).cast("long") for mask in block_masks(max_distance, lines.count())
    ]
    blocks = [xxhash64(col("simhash").bitwiseAND(mask), mask) for mask in masks]
    bands = [band_bucket(col("anchors"), i) for i in range(NUM_ANCHORS)]
    members = _filter_matching_bucket_members(lines, blocks, is_simhash_close).union(
        _filter_matching_bucket_members(_with_anchors(lines), bands, is_candidate_pair)
    )
    buckets = groups.find_shared_buckets(members)
    bucketed_lines = store(lines.drop("anchors", "short").join(buckets, "node", "semi"))
    candidates = store(_with_normalized_text(bucketed_lines, docs))
    summaries = candidates.select(
        "node", struct("simhash", "chars", "normal").alias("summary")
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        a, b = col("of_a"), col("of_b")
        is_match = summaries_may_match(a, b) & are_similar(
            a.normal, b.normal, min_similarity
        )
        return (
            groups.with_pair_values(pairs, summaries).filter(is_match).select("a", "b")
        )

    def summarize_nodes(nodes: DataFrame) -> DataFrame:
        with_counts = col("summary").withField(
            "letters", letter_counts(col("summary.normal"))
        )
        return summaries.join(nodes, "node", "semi").withColumn("summary", with_counts)

    def is_cross_cluster_match(a: Column, b: Column) -> Column:
        may_match = edit_distance_lower_bound(a.letters, b.letters) <= max_edits(
            a.getField, b.getField
        )
        # Few of these pairs match, so the upper bound is only worth computing for long lines.
        return may_match & are_similar(
            a.normal, b.normal, min_similarity, _LONG_LINE_CHARS
        )

    labels = groups.cluster_candidates(
        buckets,
        confirm=verify_pairs,
        describe=summarize_nodes,
        may_link=summaries_may_match,
        components=groups.contracted_components,
        is_link=is_cross_cluster_match,
    )
    clustered = labels.join(candidates, "node")
    representatives = clustered.groupBy("component").agg(
        min_by("node", "first").alias("node")
    )
    return clustered.join(representatives, "node", "anti").select(
        "line_hash", "simhash"
    )


def _hamming_distance(a: ColumnGetter, b: ColumnGetter, name: str) -> Column:
    return bit_count(a(name).bitwiseXOR(b(name)))


def _with_anchors(lines: DataFrame) -> DataFrame:
    """Return one row per line and type of ``anchors``: word pairs, plus trigrams for short lines.

    Short lines also get ``_PARITY_COLUMNS``, which cheaply rule out most unrelated pairs.
    """
    line_cols = ["node", "simhash", "chars", "short"]
    padded = concat(lit("  "), "short", lit("  "))
    bigram_hash = F.hash(substring("trigram", 1, 2))
    bit = call_function("shiftleft", lit(1).cast("long"), bigram_hash.bitwiseAND(63))
    parity_index = shiftright(bigram_hash, 6).bitwiseAND(1)
    parities = (
        bit_xor(when(parity_index == i, bit).otherwise(0)).alias(name)
        for i, name in enumerate(_PARITY_COLUMNS)
    )
    short_lines = store(
        lines.filter(isnotnull("short"))
        .withColumn("start", explode_outer(sequence(lit(1), col("chars") + 2)))
        .withColumn("trigram", substr(padded, "start", lit(3)))
        .groupBy(*line_cols, "anchors")
        .agg(trigram_anchors(col("trigram")).alias("by_letters"), *parities)
    )
    exploded_anchors = explode(array("anchors", "by_letters")).alias("anchors")
    return short_lines.select(
        *line_cols, *_PARITY_COLUMNS, exploded_anchors
    ).unionByName(
        lines.filter(isnull("short")).select(*line_cols, "anchors"),
        allowMissingColumns=True,
    )


def _filter_matching_bucket_members(
    lines: DataFrame,
    buckets: list[Column],
    predicate: Callable[[ColumnGetter, ColumnGetter], Column],
) -> DataFrame:
    """Return the ``bucket`` and ``node`` of lines that match another line in the same bucket."""
    join_condition = (
        (col("a.bucket") == col("b.bucket"))
        & (col("a.node") != col("b.node"))
        & predicate(lambda name: col(f"a.{name}"), lambda name: col(f"b.{name}"))
    )

    def run_pass(start: int) -> DataFrame:
        pass_buckets = array(*buckets[start : start + _TABLES_PER_PASS])
        bucketed_lines = lines.withColumn("bucket", explode(pass_buckets))
        matched = bucketed_lines.alias("a").join(
            bucketed_lines.alias("b"), join_condition, "semi"
        )
        return store(matched.select("bucket", "node"))

    return reduce(
        DataFrame.union, map(run_pass, range(0, len(buckets), _TABLES_PER_PASS))
    )


def _with_normalized_text(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each distinct line's normalized text as ``normal``, read from its source document."""
    lines_by_doc = lines.groupBy("first.document").agg(
        collect_list(struct("*")).alias("wanted")
    )
    keyed_docs = docs.select(document_key().alias("document"), "text")
    source_docs, _ = split_by_bloom_filter(keyed_docs, lines.select("first.document"))
    words = _words(get("lines", col("first.number")))
    return (
        source_docs.dropDuplicates(["document"])
        .join(lines_by_doc, "document")
        .select("wanted", split("text", "\n").alias("lines"))
        .select("lines", inline("wanted"))
        .select(*lines.columns, array_join(words, " ").alias("normal"))
    )


def _trim_common_affix(
    pair: Column, take_affix: Callable, take_rest: Callable
) -> Column:
    """Trim the common prefix or suffix of a pair's texts ``a`` and ``b``, using binary search."""
    min_length = least(F.length(pair.a), F.length(pair.b))

    def extend(affix_len: Column, exponent: Column) -> Column:
        new_len = affix_len + call_function("shiftleft", lit(1), exponent)
        return when(
            take_affix(pair.a, new_len) == take_affix(pair.b, new_len), new_len
        ).otherwise(affix_len)

    def trim(affix_len: Column) -> Column:
        return struct(
            *(take_rest(pair[n], F.length(pair[n]) - affix_len).alias(n) for n in "ab")
        )

    return aggregate(
        sequence(F.length(F.bin(min_length)) - 1, lit(0)), lit(0), extend, trim
    )


def _remove_lines(packed_docs: DataFrame, removals: DataFrame) -> DataFrame:
    """Drop the lines whose numbers are listed in ``removed`` from each text, and unpack the rows."""
    text = col("row.text")
    removed = col("removed")
    num_newlines = octet_length(text) - octet_length(replace(text, lit("\n")))
    kept_indices = array_except(sequence(lit(0), size("lines") - 1), removed)
    deduped_text = array_join(transform(kept_indices, lambda i: get("lines", i)), "\n")
    candidate_docs, unaffected_docs = split_by_bloom_filter(packed_docs, removals)
    deduped_docs = (
        candidate_docs.join(removals, "document", "left")
        .withColumn("lines", split(text, "\n"))
        .select(
            "row", deduped_text.alias("cut"), array_size(removed).alias("n_removed")
        )
    )
    return unpack_rows(
        deduped_docs.unionByName(
            unaffected_docs.select("row"), allowMissingColumns=True
        ),
        text=coalesce("cut", text),
        n_lines=coalesce(num_newlines + 1, lit(0)).cast("long"),
        n_removed=coalesce("n_removed", lit(0)).cast("long"),
    )
