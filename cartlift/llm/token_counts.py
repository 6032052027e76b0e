"""Per-section and per-field token counts, computed by tokenizing each full document once.

Tokenizing sections separately would produce different boundary tokens than those seen in training.
Instead, each token's character span is matched against the section spans.
"""

from collections.abc import Sequence
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    lit,
    nullif,
    regexp_instr,
    struct,
)

from cartlift.llm import arrays
from cartlift.llm.corpus import configure_session, sanitized_text, expand_struct
from cartlift.llm.tokenizer import load_encoder, broadcast_vocabulary

AllocationRule = Literal["first", "last", "majority", "proportional"]

SECTIONS_TYPE = "array<struct<name: string, start: long, end: long>>"
COUNTS_SCHEMA = """
    n_tokens long, n_outside long, n_crossing long,
    sections array<struct<name: string, start: long, end: long, tokens: double>>
"""


def count_tokens(
    docs: DataFrame,
    sections: Column,
    rule: AllocationRule = "majority",
    vocab_path: str | None = None,
) -> DataFrame:
    """Add ``n_tokens`` for each ``text``, and ``sections`` with per-section ``tokens`` counts.

    ``sections`` is an array of ``section`` structs. A token that overlaps one section is assigned
    to it. The ``n_crossing`` tokens that overlap several are allocated by ``rule``: to the
    ``first`` or ``last`` section, to the one with the ``majority`` of their characters (the first
    on a tie), or to all in ``proportional`` shares. Section counts plus the ``n_outside`` tokens
    that overlap no section sum to ``n_tokens``. ``vocab_path`` points to a ``tokenizers`` file.

    Sections are returned sorted by start and clipped to the text; any overlap is assigned to the
    earlier section. A null start or end defaults to that of the text, and null sections are
    dropped. Null or empty text has no tokens. Rows are processed independently, with no shuffle.
    """
    if rule not in get_args(AllocationRule):
        raise ValueError(
            f"The rule must be one of {get_args(AllocationRule)}, not {rule!r}"
        )
    configure_session(docs.sparkSession)
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, vocab_path)

    def count_batch_tokens(texts: pa.Array, spans: pa.Array) -> dict:
        token_starts, token_ends, token_offsets = load_encoder(
            vocab_broadcast.value
        ).spans(texts)
        section_offsets = arrays.sizes_to_offsets(
            pc.list_value_length(spans).fill_null(0).to_numpy()
        )
        char_offsets = arrays.sizes_to_offsets(pc.utf8_length(texts).to_numpy())
        doc_indices = arrays.offsets_to_segment_ids(section_offsets)
        names, starts, ends = _resolve_section_overlaps(
            spans.flatten(), doc_indices, char_offsets
        )
        tokens, overlap_counts = _allocate_tokens(
            token_starts, token_ends, starts, ends, rule
        )
        shift = char_offsets[doc_indices]
        fields = {
            "name": names,
            "start": starts - shift,
            "end": ends - shift,
            "tokens": tokens,
        }
        return {
            "n_tokens": np.diff(token_offsets),
            "n_outside": arrays.segment_sums(overlap_counts == 0, token_offsets),
            "n_crossing": arrays.segment_sums(overlap_counts > 1, token_offsets),
            "sections": arrays.list_array(arrays.struct_array(fields), section_offsets),
        }

    count_udf = arrays.make_arrow_udf(count_batch_tokens, COUNTS_SCHEMA)
    return expand_struct(
        docs, count_udf(sanitized_text(), array_compact(sections.cast(SECTIONS_TYPE)))
    )


def section(name: str, start: Column | int, end: Column | int) -> Column:
    """Build a section struct for the zero-based code point range ``[start, end)``."""
    start = lit(start).cast("long")
    end = lit(end).cast("long")
    return struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))


def concat_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate ``fields`` into ``text`` and add ``sections`` with one entry per field.

    Null fields are treated as empty strings. Separators are not part of any section.
    """
    values = [coalesce(col(field).cast("string"), lit("")) for field in fields]
    sections, start = [], lit(0)
    for field, value in zip(fields, values, strict=True):
        sections.append(section(field, start, start + F.length(value)))
        start = start + F.length(value) + len(separator)
    text = concat_ws(separator, *values)
    return df.withColumns({"text": text, "sections": array(*sections)})


def prose_sections() -> Column:
    """Split text into ``lead`` (first sentence), ``opening`` (rest of that line) and ``body``."""
    text = sanitized_text()

    def first_match_end(pattern: str) -> Column:
        return coalesce(
            nullif(regexp_instr(text, lit(pattern)), lit(0)), F.length(text)
        )

    sentence_end = first_match_end(r"(?<=[.!?]) |\n")
    line_end = first_match_end(r"\n")
    return array(
        section("lead", 0, sentence_end),
        section("opening", sentence_end, line_end),
        section("body", line_end, F.length(text)),
    )


def _resolve_section_overlaps(
    sections: pa.StructArray, doc_indices: np.ndarray, char_offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return names, starts and ends of sorted, disjoint sections in the concatenated texts."""
    shift = char_offsets[doc_indices]
    length = np.diff(char_offsets)[doc_indices]
    starts = shift + sections.field("start").fill_null(0).to_numpy().clip(0, length)
    ends = shift + sections.field("end").fill_null(char_offsets[-1]).to_numpy().clip(
        0, length
    )
    order = np.lexsort([starts, doc_indices])
    bounds = np.maximum.accumulate(
        np.column_stack([starts[order], ends[order]]).ravel()
    )
    return sections.field("name").take(order), bounds[::2], bounds[1::2]


def _allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: AllocationRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count per section and the number of sections each token overlaps."""
    nonempty = np.flatnonzero(ends > starts)
    # Tokens and sections are sorted, so two binary searches find each token's range of sections.
    first = np.searchsorted(ends[nonempty], token_starts, side="right")
    overlap_counts = np.searchsorted(starts[nonempty], token_ends) - first

    crossing = np.flatnonzero(overlap_counts > 1)
    pair_offsets = arrays.sizes_to_offsets(overlap_counts[crossing])
    pair_segment_ids = arrays.offsets_to_segment_ids(pair_offsets)
    token_idx = crossing[pair_segment_ids]
    section_idx = nonempty[
        arrays.concat_ranges(first[crossing], overlap_counts[crossing])
    ]
    overlap_start = np.maximum(token_starts[token_idx], starts[section_idx])
    overlap = np.minimum(token_ends[token_idx], ends[section_idx]) - overlap_start
    if rule == "proportional":
        weights = overlap / arrays.segment_sums(overlap, pair_offsets)[pair_segment_ids]
    else:
        sort_key = {"first": section_idx, "last": -section_idx, "majority": -overlap}[
            rule
        ]
        weights = np.zeros(len(section_idx))
        weights[np.lexsort([sort_key, token_idx])[pair_offsets[:-1]]] = 1

    counts = np.bincount(
        nonempty[first[overlap_counts == 1]], minlength=len(starts)
    ).astype(float)
    return counts + np.bincount(section_idx, weights, len(starts)), overlap_counts
