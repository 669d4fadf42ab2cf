"""Exact substring deduplication: remove every passage that occurs more than once in a corpus.

Recompression assigns each window of words a high-level symbol as its anchor. Adjacent windows with the same anchor
form a span (the `stretch` column), and identical windows can only occur in spans with the same symbol. Windows are
then classified in three Spark aggregations:

1. Count identical spans. This verifies the interior of every long duplicate and leaves one row per distinct span.
2. If a symbol has only one distinct span, classify all of its windows as repeated or unique.
3. Compare the remaining windows, mostly at the boundaries of duplicates, individually by a 128-bit fingerprint.

Each step is a plain aggregation that keeps one location per group, and unmarked windows default to repeated.
Even a passage in a third of all documents therefore costs one shuffled row per task and is never joined back.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    first,
    flatten,
    lit,
    shiftleft,
    sort_array,
    when,
    xxhash64,
)

from tallyworks.llm import arrays, recompression
from tallyworks.llm.frames import (
    Arrays,
    quoted_col,
    compute_columns,
    flat_map_slices,
    get_column_type,
    join_lookup,
)
from tallyworks.llm.words import Words
from tallyworks.plans.lineage import materialize, materialized

RESULT_SCHEMA = "text binary, n_words long, n_removed long, removed_spans array<struct<first_word: long, n_words: long>>"
LOCATION_COLUMNS = ("doc", "variant", "stretch")

# Window states, in increasing precedence. A WITNESS is known to be repeated, but SUSPECT windows may still match it.
REPEATED, WITNESS, SUSPECT, SETTLED, UNIQUE = range(5)
# A mark packs a span's first window, window count and state into one integer.
COUNT_BITS, STATE_BITS = 30, 3


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 35,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every word in a sequence of `window` consecutive words that also occurs elsewhere.

    Duplicates within a document count too, and all occurrences are removed. Words are split on ASCII whitespace
    and compared exactly. The remaining text keeps its whitespace, so a text without duplicates is unchanged.

    Returns:
        Every row, with its text replaced, plus `n_words` (before removal), `n_removed` and `removed_spans` (with
        zero-based word indices). Null text stays null and, like empty text, has no words. Each row is treated as
        a document even if its id is null or duplicated, so duplicate rows have all their windows removed.
    """
    if not 1 <= window <= recompression.MAX_WINDOW:
        raise ValueError(f"window must be between 1 and {recompression.MAX_WINDOW}")
    text = quoted_col(text_column).cast("string").cast("binary")
    # The variant distinguishes different texts that share an id.
    join_keys = {"doc": quoted_col(id_column), "variant": xxhash64(text)}
    location_schema = (
        f"doc {get_column_type(docs, id_column)}, variant long, stretch long"
    )
    texts = docs.select(
        text.alias("text"), *(key.alias(name) for name, key in join_keys.items())
    )

    marks = _classify_spans(texts, window, location_schema)
    marked_df = join_lookup(
        texts,
        {name: col(name) for name in join_keys},
        marks,
        lambda matched: {"marks": matched["marks"]},
    )
    marks = marks.union(_classify_windows(marked_df, window, location_schema))
    marks = materialize(
        marks.groupBy(*join_keys).agg(flatten(collect_list("marks")).alias("marks"))
    )

    def build_output_columns(matched: Column) -> dict[str, Column]:
        result = compute_columns(
            partial(_remove_repeated_words, window),
            RESULT_SCHEMA,
            text,
            matched["marks"],
        )
        return {text_column: result.pop("text").cast("string"), **result}

    return join_lookup(docs, join_keys, marks, build_output_columns)


def _classify_spans(texts: DataFrame, window: int, location_schema: str) -> DataFrame:
    spans = flat_map_slices(
        texts,
        partial(_extract_spans, window),
        f"symbol long, fingerprint long, anchors int, {location_schema}",
    )
    first_location = (first(name).alias(name) for name in LOCATION_COLUMNS)
    grouped_spans = spans.groupBy("symbol", "fingerprint", "anchors")
    is_singleton = col("is_lone")
    with materialized(
        grouped_spans.agg((count("*") == 1).alias("is_lone"), *first_location).drop(
            "fingerprint"
        )
    ) as distinct_spans:
        candidate_marks = _encode_marks(
            distinct_spans, when(is_singleton, SUSPECT).otherwise(WITNESS)
        )
        resolved_spans = _filter_singleton_groups(
            distinct_spans, ["symbol"], "anchors", "is_lone"
        )
        resolved_marks = _encode_marks(
            resolved_spans, when(is_singleton, UNIQUE).otherwise(SETTLED)
        )
        return materialize(
            _collect_marks_by_document(candidate_marks.union(resolved_marks))
        )


def _classify_windows(
    marked_df: DataFrame, window: int, location_schema: str
) -> DataFrame:
    windows = flat_map_slices(
        marked_df,
        partial(_hash_candidate_windows, window),
        f"high long, low long, copies int, {location_schema}",
    )
    return _collect_marks_by_document(
        _encode_marks(
            _filter_singleton_groups(windows, ["high", "low"], "copies"), lit(UNIQUE)
        )
    )


def _filter_singleton_groups(
    df: DataFrame, keys: list[str], weight_column: str, *extra_columns: str
) -> DataFrame:
    passthrough_aggs = (
        F.max(name).alias(name) for name in (*LOCATION_COLUMNS, *extra_columns)
    )
    return (
        df.groupBy(*keys)
        .agg(F.sum(weight_column).alias(weight_column), *passthrough_aggs)
        .filter(col(weight_column) == 1)
    )


def _encode_marks(locations: DataFrame, state: Column) -> DataFrame:
    return locations.select(
        "doc", "variant", (shiftleft("stretch", STATE_BITS) + state).alias("mark")
    )


def _collect_marks_by_document(marks_df: DataFrame) -> DataFrame:
    """Collect and compact the `marks` of each document. There are at most two per word."""
    collected_df = marks_df.groupBy("doc", "variant").agg(
        sort_array(collect_list("mark")).alias("marks")
    )
    return collected_df.withColumns(
        compute_columns(_compact_marks, "marks array<long>", col("marks"))
    )


def _compact_marks(mark_lists: pa.Array) -> Arrays:
    """Drop superseded marks from each sorted list and merge adjacent spans with the same state."""
    marks, offsets = arrays.from_lists(mark_lists)
    last_indices = (
        arrays.run_offsets(arrays.owners(offsets), marks >> STATE_BITS)[1:] - 1
    )
    rows, (starts, counts, states) = arrays.owners(offsets)[
        last_indices
    ], _decode_marks(marks[last_indices])
    runs = arrays.run_offsets(
        rows, states, starts - arrays.counts_to_offsets(counts)[:-1]
    )
    merged = (
        starts[runs[:-1]] << COUNT_BITS | arrays.row_sums(counts, runs)
    ) << STATE_BITS | states[runs[:-1]]
    return [
        arrays.to_lists(
            merged, np.searchsorted(rows[runs[:-1]], np.arange(len(offsets)))
        )
    ]


def _decode_marks(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        marks >> (COUNT_BITS + STATE_BITS),
        (marks >> STATE_BITS) % 2**COUNT_BITS,
        marks % 2**STATE_BITS,
    )


def _extract_spans(
    window: int, texts: pa.Array, docs: pa.Array, variants: pa.Array
) -> Arrays:
    """Return each span's anchor symbol, content hash, number of anchor positions and location."""
    words = Words(texts)
    hashes = words.hashes()
    windows = words.window_starts(window)
    rows = arrays.owners(words.offsets)[windows]
    symbols, anchor_starts = (
        field[windows] for field in recompression.anchors(hashes, window)
    )
    offsets = arrays.run_offsets(rows, symbols)
    anchor_counts = np.diff(
        np.searchsorted(arrays.run_offsets(rows, symbols, anchor_starts), offsets)
    )
    symbols = symbols[offsets[:-1]]
    rows = rows[offsets[:-1]]
    span_starts = windows[offsets[:-1]]
    counts = np.diff(offsets)
    fingerprints = _hash_passages(
        hashes, arrays.GOLDEN_GAMMA, span_starts, counts + window - 1
    )
    packed_spans = (span_starts - words.offsets[rows]) << COUNT_BITS | counts
    return (
        symbols.view(np.int64),
        fingerprints,
        anchor_counts,
        docs.take(rows),
        variants.take(rows),
        packed_spans,
    )


def _hash_candidate_windows(
    window: int, texts: pa.Array, docs: pa.Array, variants: pa.Array, marks: pa.Array
) -> Arrays:
    """Return two independent hashes, the minimum occurrence count and the location of each SUSPECT or WITNESS window."""
    words = Words(texts)
    hashes = words.hashes()
    states = _get_window_states(words, marks)
    windows = np.flatnonzero((states == SUSPECT) | (states == WITNESS))
    hash_inputs = zip((hashes, arrays.mix64(hashes)), arrays.MIX_MULTIPLIERS)
    high, low = (
        _hash_passages(word_hashes, base, windows, window)
        for word_hashes, base in hash_inputs
    )
    rows = arrays.owners(words.offsets)[windows]
    packed_spans = (windows - words.offsets[rows]) << COUNT_BITS | 1
    return (
        high,
        low,
        1 + (states[windows] == WITNESS),
        docs.take(rows),
        variants.take(rows),
        packed_spans,
    )


def _hash_passages(
    hashes: np.ndarray, base: np.uint64, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute a polynomial rolling hash of each passage's word hashes in `base`, modulo 2**64."""
    powers = np.cumprod(np.full(len(hashes), base))
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    inverse_powers = np.cumprod(
        np.full(len(hashes), np.uint64(pow(int(base), -1, 2**64)))
    )
    return (
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    ).view(np.int64)


def _get_window_states(words: Words, mark_lists: pa.Array) -> np.ndarray:
    """Return the state of the window starting at each word."""
    marks, offsets = arrays.from_lists(mark_lists)
    starts, counts, span_states = _decode_marks(marks)
    windows = arrays.ranges(words.offsets[arrays.owners(offsets)] + starts, counts)
    states = np.full(len(words), REPEATED)
    np.maximum.at(states, windows, np.repeat(span_states, counts))
    return states


def _remove_repeated_words(window: int, texts: pa.Array, marks: pa.Array) -> Arrays:
    words = Words(texts)
    windows = words.window_starts(window)
    repeated = windows[_get_window_states(words, marks)[windows] != UNIQUE]
    rows = arrays.owners(words.offsets)[repeated]
    gaps_before = np.cumsum(np.diff(repeated, prepend=0) > window)
    runs = arrays.run_offsets(rows, gaps_before)
    rows = rows[runs[:-1]]
    starts = repeated[runs[:-1]]
    ends = repeated[runs[1:] - 1] + window

    span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    spans = pa.StructArray.from_arrays(
        [starts - words.offsets[rows], ends - starts], ["first_word", "n_words"]
    )
    deduplicated = pc.if_else(
        texts.is_valid(), _remove_spans(words, rows, starts, ends, span_offsets), None
    )
    return (
        deduplicated,
        words.counts,
        arrays.row_sums(ends - starts, span_offsets),
        arrays.to_lists(spans, span_offsets),
    )


def _remove_spans(
    words: Words,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    offsets: np.ndarray,
) -> pa.Array:
    """Remove each span and its trailing whitespace, plus its leading whitespace if it ends the text."""
    at_text_start = starts == words.offsets[rows]
    at_text_end = ends == words.offsets[rows + 1]
    whitespace_starts = np.where(
        at_text_start, words.text_offsets[rows], words.ends[starts - 1]
    )
    byte_starts = np.where(at_text_end, whitespace_starts, words.starts[starts])
    byte_ends = np.where(
        at_text_end,
        words.text_offsets[rows + 1],
        words.starts[np.minimum(ends, len(words) - 1)],
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[arrays.ranges(byte_starts, byte_ends - byte_starts)] = False
    return arrays.to_binary(
        words.data[keep_mask],
        words.text_offsets - arrays.counts_to_offsets(byte_ends - byte_starts)[offsets],
    )
