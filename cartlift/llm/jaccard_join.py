"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

Tokens in each set are sorted by ascending document frequency. If two sets must share ``o`` tokens,
then their first ``size - o + m`` tokens share at least ``m``, for any ``m``. Each document picks
its ``m`` with a cost model (Wang, Li and Feng, 2012): a longer prefix needs more index lookups,
but requiring more matches prunes more candidates before verification.

Candidate pairs are never materialized as rows. Similar documents are indexed together in blocks of
bounded size. Each document probes the blocks that pass its prefix filter, and each block emits
only link counts and enough edges to preserve the connected components.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    log2,
    md5,
    pmod,
    posexplode,
    reverse,
    sequence,
    struct,
    transform,
    xxhash64,
)

from cartlift.functions.numbers import zero_if_null
from cartlift.llm import arrays
from cartlift.llm.components import connected_components
from cartlift.llm.corpus import (
    deduplicate_by_key,
    configure_session,
    unique_column_name,
)
from cartlift.llm.shingle_sets import (
    approx_doc_frequency,
    profile_shingles,
    build_token_sets,
)
from cartlift.operators.joins import broadcast_if_small, join_skewed, union_all
from cartlift.operators.ordering import top_k_per_group
from cartlift.session import changed_settings
from cartlift.sources.storage import ScratchDir, materialize

MAX_PREFIX_MATCHES = 8
# Cost model: verifying this many tokens of a candidate costs about one index lookup.
TOKENS_PER_LOOKUP = 32
BLOCK_DOCUMENTS = 256
BLOCK_TOKENS = 1 << 18
# The shingle shuffle is by far the largest and is read only once, so clean up its files eagerly.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

BEYOND_PREFIX = MAX_PREFIX_MATCHES + 1
ABSENT = MAX_PREFIX_MATCHES + 2
SET_COLUMNS = ["doc_id", "n_shingles", "copies", "tokens", "matches"]


def jaccard_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, count_links: bool = True
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and, optionally, ``n_links`` for each ``doc_id``.

    Each document is a set of ``width``-word shingles, with ASCII letters lowercased; a shorter
    document is a single shingle. Two documents are linked if their Jaccard similarity is at least
    ``threshold``. ``component_id`` is the smallest id in the connected component. There are no
    false negatives, barring a 64-bit hash collision between two shingles of a pair.

    Exact duplicates, and near duplicates that differ only in shingles unique to them, are collapsed
    into one representative. Counting links among other near duplicates requires comparing every
    pair. With ``count_links=False``, documents already known to be connected are not compared, so
    the cost of a very large cluster is close to linear in its size.

    Texts that are null or contain no words have no links. Rows are deduplicated by ``doc_id``,
    keeping the maximum text, and rows with a null ``doc_id`` are ignored.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the width at least 1"
        )
    configure_session(docs.sparkSession)
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = deduplicate_by_key(docs, "doc_id", "text")
    with ScratchDir(docs.sparkSession) as scratch:
        members, sets = _deduplicate_sets(texts, width, ratio, scratch)
        components = (
            _find_components_with_link_counts if count_links else _find_components
        )(sets, ratio, scratch)
        by_representative = components.withColumnRenamed("doc_id", "original")
        result = join_skewed(members, by_representative, "original", "left")
        columns = [coalesce("component_id", "original").alias("component_id")]
        if count_links:
            columns.append((col("copies") - 1 + zero_if_null("links")).alias("n_links"))
        return materialize(result.select("doc_id", "n_shingles", *columns))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``jaccard_components`` component.

    If several rows share that id, one with the maximum text is kept. All null-id rows are kept.
    """
    components = jaccard_components(docs, width, threshold, count_links=False)
    duplicate_ids = components.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    deduplicated = docs.join(
        broadcast_if_small(duplicate_ids),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )
    has_id = col("doc_id").isNotNull()
    rank_col = unique_column_name(docs, "place")
    if docs.filter(has_id).count() == components.count():
        return deduplicated
    unique_docs = top_k_per_group(
        deduplicated.filter(has_id), "doc_id", [desc("text")], 1, rank_col
    ).drop(rank_col)
    return unique_docs.union(docs.filter(~has_id))


def _deduplicate_sets(
    texts: DataFrame, width: int, threshold: Fraction, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Return each document with its representative (``original``) and group size (``copies``), and
    the token sets of the representatives that could link to another."""
    profiles = scratch.materialize(profile_shingles(texts, width))
    has_words = col("n_shingles") > 0
    is_representative = col("doc_id") == col("original")
    singletons = profiles.withColumns({"original": col("doc_id"), "copies": lit(1)})
    exact_duplicates = _find_exact_duplicates(
        singletons.filter(has_words), F.hex("fingerprint")
    )
    members = scratch.materialize(
        _merge_duplicates(singletons.drop("fingerprint", "frequent"), exact_duplicates)
    )

    sets = build_token_sets(
        texts, profiles, members.filter(has_words & is_representative), width, threshold
    )
    sets = sets.withColumn("original", col("doc_id"))
    with changed_settings(texts.sparkSession, SHUFFLE_CLEANUP_CONF):
        sets = scratch.materialize(sets)
    # Equal-sized sets that differ only in their unique shingles are equally similar to every other
    # set. If they also link to each other (e.g. templated pages), treat them as exact duplicates.
    mergeable_sets = sets.filter(
        _max_unmatched_tokens(_min_overlap_ratio(threshold)) >= 0
    )
    signature = md5(struct("n_shingles", "tokens").cast("string"))
    equivalent_sets = scratch.materialize(
        _find_exact_duplicates(mergeable_sets, signature)
    )
    representatives = _merge_duplicates(sets, equivalent_sets).filter(is_representative)
    prepared = representatives.withColumns(
        {"matches": _choose_prefix_matches(threshold), "kin": _locality_key()}
    )
    return _merge_duplicates(members, equivalent_sets), scratch.materialize(prepared)


def _find_exact_duplicates(representatives: DataFrame, key: Column) -> DataFrame:
    """Return each ``original`` whose string key is duplicated, with its group's smallest id
    (``first``) and summed copies (``total``)."""
    keyed = representatives.select("original", "copies", key.alias("key"))
    groups = keyed.groupBy(col("key").alias("shared")).agg(
        F.min("original").alias("first"),
        F.sum("copies").alias("total"),
        count("*").alias("n"),
    )
    # Reverse the join key so the join does not reuse the aggregation's partitioning, which would
    # prevent skewed partitions from being split.
    joined = keyed.join(
        groups.filter(col("n") > 1), reverse("key") == reverse("shared")
    )
    return joined.select("original", "first", "total")


def _merge_duplicates(rows: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Set each duplicate's ``original`` and ``copies`` to its group's smallest id and total."""
    updates = {
        "original": coalesce("first", "original"),
        "copies": coalesce("total", "copies"),
    }
    return (
        join_skewed(rows, duplicates, "original", "left")
        .withColumns(updates)
        .select(rows.columns)
    )


def _max_unmatched_tokens(overlap_ratio: Fraction) -> Column:
    """Return how many of a set's tokens can go unmatched while still meeting ``overlap_ratio``."""
    min_overlap = ceil(
        col("n_shingles") * overlap_ratio.numerator / overlap_ratio.denominator
    )
    return (F.size("tokens") - min_overlap).cast("int")


def _min_overlap_ratio(threshold: Fraction) -> Fraction:
    """Return the overlap ratio required of a pair's smaller set; the larger needs ``threshold``."""
    return 2 * threshold / (1 + threshold)


def _choose_prefix_matches(threshold: Fraction) -> Column:
    """Choose the number of required prefix matches ``m`` that minimizes a set's estimated cost.

    Each prefix token costs one lookup per other set containing it. A candidate needs ``m`` matches,
    so there are at most ``lookups / m`` candidates, each of which must be verified.
    """
    max_unmatched = _max_unmatched_tokens(threshold)
    size = F.size("tokens")

    def estimate_cost(matches: Column) -> Column:
        prefix = F.slice("tokens", 1, max_unmatched + matches)
        lookups = aggregate(
            prefix, lit(0.0), lambda acc, x: acc + approx_doc_frequency(x) - 1
        )
        cost = lookups + lookups / matches * size / TOKENS_PER_LOOKUP
        return struct(cost, matches.alias("matches"))

    choices = sequence(lit(1), least(lit(MAX_PREFIX_MATCHES), size - max_unmatched))
    return array_min(transform(choices, estimate_cost))["matches"]


def _locality_key() -> Column:
    """Return a MinHash that similar sets are likely to share. It only affects block assignment."""
    return array_min(transform("tokens", lambda token: xxhash64(token)))


def _find_components_with_link_counts(
    sets: DataFrame, threshold: Fraction, scratch: ScratchDir
) -> DataFrame:
    """Return each linked set's ``component_id`` and its ``links`` to documents with other sets."""
    placed = _assign_blocks(sets, scratch)
    candidate_blocks = scratch.materialize(_find_candidate_blocks(placed, threshold))
    verified = scratch.materialize(_verify(placed, candidate_blocks, threshold))
    link_counts = verified.groupBy("doc_id").agg(F.sum("links").alias("links"))
    return link_counts.join(connected_components(verified, scratch), "doc_id", "left")


def _find_components(
    sets: DataFrame, threshold: Fraction, scratch: ScratchDir
) -> DataFrame:
    """Return the ``component_id`` of each set other than its component's root (smallest id).

    In a bucket that spans several blocks, each set first probes its own block and the bucket's
    first block. Large components found by this pass are marked ``closed``, and the main pass skips
    comparisons within them.
    """
    placed = _assign_blocks(sets, scratch)
    skewed_sets = placed.filter(col("slices") > 1)
    edges = []
    if not skewed_sets.isEmpty():
        initial_blocks = array_distinct(array("block", _block_id(lit(0).cast("long"))))
        initial_probes = skewed_sets.select(
            "doc_id", "n_shingles", explode(initial_blocks).alias("block")
        )
        initial_edges = _verify(
            skewed_sets, initial_probes, threshold, each_pair_once=False
        )
        initial_components = connected_components(initial_edges, scratch)
        edges.append(initial_components.withColumnRenamed("component_id", "other"))
        placed = _assign_blocks(
            _with_closed_components(sets, initial_components, scratch), scratch
        )
    edges.append(
        _verify(
            placed,
            scratch.materialize(_find_candidate_blocks(placed, threshold)),
            threshold,
        )
    )
    return connected_components(union_all(edges), scratch)


def _with_closed_components(
    sets: DataFrame, components: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Set ``closed`` and ``kin`` to the component id in components large enough to fill a block."""
    large_components = (
        components.groupBy("component_id")
        .count()
        .filter(col("count") >= BLOCK_DOCUMENTS)
    )
    roots = large_components.select(col("component_id").alias("doc_id"), "component_id")
    members = join_skewed(
        components, large_components, "component_id", "left_semi"
    ).union(roots)
    closed = scratch.materialize(members.withColumnRenamed("component_id", "closed"))
    return sets.join(closed, "doc_id", "left").withColumn(
        "kin", coalesce("closed", "kin")
    )


def _assign_blocks(sets: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Assign each set to a ``block``.

    Sets are bucketed by locality key (``kin``) and size, and each bucket (``family``) is
    hash-partitioned into ``slices`` blocks.
    """
    magnitude = ceil(log2(F.size("tokens"))).cast("int")
    bucketed = sets.withColumns(
        {"magnitude": magnitude, "family": xxhash64("kin", magnitude)}
    )
    capacity = least(
        lit(BLOCK_DOCUMENTS), BLOCK_TOKENS / F.pow(lit(2), F.max("magnitude"))
    )
    block_counts = bucketed.groupBy("family").agg(
        ceil(count("*") / capacity).alias("slices")
    )
    skewed_buckets = scratch.materialize(block_counts.filter(col("slices") > 1))
    joined = join_skewed(bucketed, skewed_buckets, "family", "left")
    return joined.withColumn(
        "block", _block_id(zero_if_null(pmod(xxhash64("doc_id"), "slices")))
    )


def _block_id(number: Column) -> Column:
    return xxhash64("family", number)


def _find_candidate_blocks(placed: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each ``doc_id`` with every ``block`` whose smaller sets pass its prefix filter.

    A posting's ``level`` is the smallest required match count that puts the token in a prefix, so a
    single inverted index supports every match count.
    """
    size = col("n_shingles")
    component_cols = ["closed"] if "closed" in placed.columns else []
    max_unmatched = _max_unmatched_tokens(_min_overlap_ratio(threshold))
    longest_prefix = F.slice(
        "tokens", 1, greatest(max_unmatched + MAX_PREFIX_MATCHES, lit(0))
    )
    postings = placed.filter(max_unmatched >= 0).select(
        "*",
        max_unmatched.alias("spare"),
        posexplode(longest_prefix).alias("position", "token"),
    )
    index = postings.groupBy("token", "block", *component_cols).agg(
        F.min(col("position") + 1 - col("spare")).alias("level"),
        F.min(size).alias("smallest"),
        F.max(size).alias("largest"),
        F.min("doc_id").alias("first"),
    )

    prefix = F.slice("tokens", 1, _max_unmatched_tokens(threshold) + col("matches"))
    probes = placed.select(
        "doc_id", size, "matches", *component_cols, explode(prefix).alias("token")
    )
    hits = (
        _join_across_components(probes, index)
        if component_cols
        else probes.join(index, "token")
    )
    has_lower_id_tie = (col("smallest") == size) & (col("first") < col("doc_id"))
    candidates = hits.filter(
        (col("level") <= col("matches"))
        & ((col("smallest") < size) | has_lower_id_tie)
        & (col("largest") * threshold.denominator >= size * threshold.numerator)
    )
    match_counts = candidates.groupBy("doc_id", size, "block", "matches").count()
    return match_counts.filter(col("count") >= col("matches")).select(
        "doc_id", size, "block"
    )


def _join_across_components(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Join on ``token`` without generating pairs within the same closed component."""
    postings = index.withColumn("group", xxhash64("closed")).drop("closed")
    probe_groups = probes.join(postings.select("token", "group").distinct(), "token")
    cross_component_probes = probe_groups.filter(
        col("closed").isNull() | (xxhash64("closed") != col("group"))
    )
    return cross_component_probes.join(postings, ["token", "group"])


def _verify(
    placed: DataFrame,
    visits: DataFrame,
    threshold: Fraction,
    each_pair_once: bool = True,
) -> DataFrame:
    """Verify candidates, returning partial ``links`` counts and ``(doc_id, other)`` edges.

    A block's probes are salted into partitions (``portion``) no larger than a block. The block is
    replicated to each partition, and each ``(block, portion)`` tile is verified independently.
    """
    load_factor = greatest(
        count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_TOKENS
    )
    salt_counts = visits.groupBy("block").agg(ceil(load_factor).alias("portions"))
    salt = pmod(xxhash64("doc_id", "block"), "portions").alias("portion")
    tile_assignments = join_skewed(visits, salt_counts, "block").select(
        "doc_id", "block", salt
    )
    probe_side = placed.select(SET_COLUMNS).join(tile_assignments, "doc_id")
    all_salts = explode(sequence(lit(0), col("portions") - 1)).alias("portion")
    build_side = placed.join(salt_counts, "block").select(
        *SET_COLUMNS, "block", all_salts
    )
    combined = build_side.withColumn("is_host", lit(True)).unionByName(
        probe_side.withColumn("is_host", lit(False))
    )
    max_unmatched_cols = {
        "probe_spare": _max_unmatched_tokens(threshold),
        "index_spare": _max_unmatched_tokens(
            _min_overlap_ratio(threshold) if each_pair_once else threshold
        ),
    }

    def verify_tile(rows: pa.Table) -> pa.Table:
        return _verify_tile(rows, threshold, each_pair_once)

    by_tile = combined.withColumns(max_unmatched_cols).groupBy("block", "portion")
    return by_tile.applyInArrow(verify_tile, "doc_id long, other long, links long")


def _verify_tile(rows: pa.Table, threshold: Fraction, each_pair_once: bool) -> pa.Table:
    rows = rows.sort_by([("is_host", "descending"), ("doc_id", "ascending")])
    ids, sizes, copies, tokens, matches = (
        rows[name].to_numpy() for name in SET_COLUMNS
    )
    build_rows = np.flatnonzero(rows["is_host"].to_numpy())
    vocabulary, levels = _build_block_index(
        tokens[build_rows], rows["index_spare"].to_numpy()[build_rows]
    )
    prefix_lengths = rows["probe_spare"].to_numpy() + matches
    build_ids = ids[build_rows]
    build_sizes = sizes[build_rows]

    link_counts = np.zeros(len(ids), np.int64)
    edges = []
    roots = build_ids.copy()
    for probe in range(len(build_rows), len(ids)):
        found, token_indices = arrays.find_sorted(vocabulary, tokens[probe])
        size = sizes[probe]
        prefix_indices = token_indices[: found[: prefix_lengths[probe]].sum()]
        is_candidate = (levels[prefix_indices] <= matches[probe]).sum(0) >= matches[
            probe
        ]
        if each_pair_once:
            is_candidate &= (build_sizes < size) | (
                (build_sizes == size) & (build_ids < ids[probe])
            )
        candidates = np.flatnonzero(is_candidate)
        intersection = (levels[token_indices][:, candidates] != ABSENT).sum(0)
        union = size + build_sizes[candidates] - intersection
        linked = candidates[
            intersection * threshold.denominator >= union * threshold.numerator
        ]
        link_counts[probe] = copies[linked].sum()
        link_counts[linked] += copies[probe]
        # Build-side sets already connected by earlier probes need only one edge, to their root.
        linked_roots = sorted(set(roots[linked].tolist()))
        edges += [(ids[probe], root, 0) for root in linked_roots]
        if len(linked_roots) > 1:
            roots[np.isin(roots, linked_roots)] = linked_roots[0]

    count_rows = np.column_stack([ids, ids, link_counts])[link_counts > 0]
    output_rows = np.concatenate([count_rows, np.array(edges, np.int64).reshape(-1, 3)])
    return pa.table(list(output_rows.T), names=["doc_id", "other", "links"])


def _build_block_index(
    token_lists: np.ndarray, max_unmatched: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted vocabulary and a ``[token, set]`` matrix of prefix levels."""
    offsets = arrays.sizes_to_offsets([len(tokens) for tokens in token_lists])
    set_indices = arrays.offsets_to_segment_ids(offsets)
    vocabulary, token_indices = np.unique(
        np.concatenate(token_lists), return_inverse=True
    )
    levels = np.full((len(vocabulary), len(token_lists)), ABSENT, np.uint8)
    positions = np.arange(offsets[-1]) - offsets[set_indices]
    levels[token_indices, set_indices] = (
        positions + 1 - max_unmatched[set_indices]
    ).clip(1, BEYOND_PREFIX)
    return vocabulary, levels
