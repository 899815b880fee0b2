"""Detect benchmark contamination in training documents using a prefix-filtered join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.documents import (
    ascii_lower,
    row_key,
    clean_text,
    pack_row,
    unpack_row_with_results,
    word_count,
    extract_words,
)
from ledgerloom.operators.costly import once, spread
from ledgerloom.operators.grouped import lookup, top_n
from ledgerloom.workspace import spooled

# Matches sequences of ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_ELEMENT = 32


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_changed_words: int = 0,
    shingle_words: int = 4,
    broadcast_bytes: int = _BROADCAST_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_positions``, ``item_ids`` and ``contaminated`` to ``docs``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each item is split into sliding
    windows of ``window_words`` words; a shorter item forms a single window. Documents are matched
    against these windows, ignoring punctuation and ASCII case. Up to ``max_changed_words`` words
    may differ, capped so that at least one shingle of the window stays intact. ``hit_positions``
    holds the 0-based positions of matched words, and ``item_ids`` the matched items, sorted as
    strings.

    Null texts have no words. Every row gets a result based on its own text, regardless of its id.
    Duplicate items count once, and items with a null id match but are omitted from ``item_ids``.
    Texts are never truncated. Input columns are preserved unless a result column has the same
    name. Empty ``docs`` yields no rows, and an empty benchmark matches nothing.

    Each window's shingles are ranked by corpus frequency, rarest first. A changed word affects at
    most ``shingle_words`` shingles, so every match must contain one of the first few (the rarest
    one, for exact matching). Only that prefix is joined. Each joined shingle gives a candidate
    start position, which is bounds-checked and then verified word by word. The benchmark side of
    the joins is broadcast if its estimated size is at most ``broadcast_bytes``, and shuffled
    otherwise.
    """
    windows = spooled(
        _build_benchmark_windows(
            benchmark, window_words, shingle_words, max_changed_words
        )
    )
    widths, n_bytes = windows.agg(
        F.collect_set("width"), F.sum(_estimate_window_bytes())
    ).first()

    def broadcast_if_small(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if (n_bytes or 0) <= broadcast_bytes else df

    hashes = _hash_shingles(F.col("window.words"), F.col("width"), shingle_words)
    shingles = windows.select("*", F.posexplode(hashes).alias("offset", "shingle"))
    shingle_keys = broadcast_if_small(shingles.select("shingle").distinct())
    occurrences = spooled(
        lookup(_document_shingles(docs, widths), shingle_keys, ["shingle"], "semi")
    )

    prefixes = _select_prefix_shingles(
        shingles, occurrences, max_changed_words * shingle_words + 1
    )
    start = F.col("position") - F.col("offset")
    candidates = (
        lookup(occurrences, broadcast_if_small(prefixes), ["shingle"], "inner")
        .where((start >= 0) & (start + F.size("window.words") <= F.col("n_words")))
        .groupBy("row_key", "window")
        .agg(F.collect_set(start).alias("starts"))
        .groupBy("row_key")
        .agg(F.collect_list(F.struct("window.*", "starts")).alias("candidates"))
    )
    return _verify_candidates(
        lookup(docs.select(row_key(), pack_row()), candidates, ["row_key"])
    )


def _tokenize_words(text: Column) -> Column:
    return once(extract_words(ascii_lower(text), WORD_PATTERN)).alias("words")


def _runs(words: Column, length: Column) -> Column:
    """Return the 1-based start of each n-gram of ``length`` words, or null if there are none."""
    n_ngrams = F.size(words) - length + 1
    return F.when(n_ngrams > 0, F.sequence(F.lit(1), n_ngrams))


def _hash_shingles(words: Column, width: Column, max_width: int) -> Column:
    """Hash each shingle of ``width`` words. Indexing individual words is faster than slicing."""

    def hash_shingle(pos: Column) -> Column:
        next_words = (
            F.when(width > step, F.get(words, pos + (step - 1)))
            for step in range(1, max_width)
        )
        return F.xxhash64(F.get(words, pos - 1), *next_words)

    return F.transform(_runs(words, width), hash_shingle)


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int, max_changed: int
) -> DataFrame:
    """Return each distinct ``window`` with its shingle ``width`` and ``prefix_size``."""
    items = benchmark.select(
        F.col("item_id").cast("string"), _tokenize_words(clean_text())
    )
    size = F.least(F.size("words"), F.lit(window_words))
    windows = F.transform(
        _runs(F.col("words"), size), lambda pos: F.slice("words", pos, size)
    )
    distinct_windows = (
        items.where(size > 0)
        .select("item_id", F.explode(windows).alias("words"))
        .groupBy("words")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
    width = F.least(size, F.lit(shingle_words))
    tolerance = F.least(F.floor((size - width) / width), F.lit(max_changed))
    return distinct_windows.select(
        F.struct("words", "item_ids", tolerance.alias("tolerance")).alias("window"),
        width.alias("width"),
        (tolerance * width + 1).alias("prefix_size"),
    )


def _estimate_window_bytes() -> Column:
    """Return an upper bound on the bytes one window adds to either table that may be broadcast."""
    elements = F.concat("window.words", "window.item_ids")
    overhead = _BYTES_PER_ELEMENT * (F.size(elements) + 4)
    return (F.octet_length(F.array_join(elements, "")) + overhead) * F.col(
        "prefix_size"
    )


def _document_shingles(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    shingles = _hash_shingles(F.col("words"), F.col("width"), max(widths, default=1))
    return (
        spread(docs)
        .select(row_key(), _tokenize_words(clean_text()))
        .withColumn("width", F.explode(F.lit(widths).cast("array<int>")))
        .select("row_key", F.size("words").alias("n_words"), shingles.alias("shingles"))
        .select(
            "row_key",
            "n_words",
            F.posexplode_outer("shingles").alias("position", "shingle"),
        )
    )


def _select_prefix_shingles(
    shingles: DataFrame, occurrences: DataFrame, max_prefix_size: int
) -> DataFrame:
    frequencies = occurrences.groupBy("shingle").count()
    rarest_first = [F.asc_nulls_first("count"), "offset"]
    ranked = top_n(
        lookup(shingles, frequencies, ["shingle"]),
        ["window"],
        rarest_first,
        max_prefix_size,
    )
    return ranked.where(F.col("rank") <= F.col("prefix_size")).select(
        "shingle", "offset", "window"
    )


def _verify_candidates(df: DataFrame) -> DataFrame:
    def verify_starts(candidate: Column) -> Column:
        def matches_at(start: Column) -> Column:
            doc_words = F.slice("words", start + 1, F.size(candidate["words"]))
            is_equal = F.zip_with(
                doc_words, candidate["words"], lambda left, right: left == right
            )
            return F.size(F.array_remove(is_equal, True)) <= candidate["tolerance"]

        return candidate.withField("starts", F.filter(candidate["starts"], matches_at))

    def get_hit_positions(match: Column) -> Column:
        last_offset = F.size(match["words"]) - 1
        return F.flatten(
            F.transform(match["starts"], lambda pos: F.sequence(pos, pos + last_offset))
        )

    def union_arrays(arrays: Column) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(arrays)))

    verified = F.transform(F.coalesce("candidates", F.array()), verify_starts)
    matches = F.filter(verified, lambda match: F.size(match["starts"]) > 0)
    text = clean_text("row.text")
    df = df.select(
        "row", "candidates", _tokenize_words(F.when(F.isnotnull("candidates"), text))
    )
    df = df.select("row", once(matches).alias("matches"))
    results = {
        "n_words": word_count(text, WORD_PATTERN),
        "hit_positions": union_arrays(F.transform("matches", get_hit_positions)),
        "item_ids": union_arrays(F.col("matches.item_ids")),
        "contaminated": F.size("matches") > 0,
    }
    return unpack_row_with_results(df, results)
