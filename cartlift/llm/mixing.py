"""Mix sources to target weights by pivotal sampling, using only built-in Spark functions.

A source sampled at a rate of 1.3 contributes every document once, plus a second copy with
probability 0.3. Independent draws would miss the target through sampling variance. Pivotal sampling
(Deville and Tillé, 1998) instead transfers word-weighted probability mass between two undecided
documents until one is selected or rejected. This preserves each document's inclusion probability
and the source total, and leaves one undecided document per source.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    avg,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    pmod,
    regexp_count,
    sequence,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from cartlift.functions.numbers import hashed_uniform, zero_if_null, sum_where
from cartlift.llm.corpus import WORD_PATTERN, unique_column_name
from cartlift.operators.joins import broadcast_if_small, union_all
from cartlift.operators.ordering import add_running_total
from cartlift.session import enable_skew_handling
from cartlift.sources.storage import ScratchDir, materialize

# Fixed-point scale for probabilities, so that mass transfers have no rounding error.
RESOLUTION = 1 << 30
DOCUMENT_KEY = ["doc_id", "source", "size"]

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 128,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    A document's ``size`` is its word count. ``budget`` times the total word count is allocated to
    the sources by ``weights``: either a mapping, where missing sources default to 0, or a sequence
    assigned cyclically to the sources in code point order. Null counts as a source and sorts last.
    Each ``target`` is capped at ``max_copies`` times ``source_size``, and the excess is
    redistributed by weight.

    Each document's copy count is its source's sampling rate rounded down or up. Sampling runs as a
    tree reduction over groups of about ``fan_in``, so a huge source only adds a few levels.
    Documents longer than their source's mean are sampled first, and the rest compensate for the
    resulting rounding error. A source's ``taken`` word count therefore misses its target by at most
    half of one document, usually a short one. The result is deterministic for a given ``seed``,
    regardless of partitioning.

    Rows with the same ``doc_id``, ``source`` and size (null-safe) are treated as one document, with
    the row count in ``rows``. Documents without words get no copies.
    """
    enable_skew_handling(docs.sparkSession)
    source = col("source").cast("string")
    rate = col("rate")
    words = _total_words()
    row_sizes = docs.select("doc_id", source, _word_count().alias("size"))
    with ScratchDir(docs.sparkSession) as scratch:
        doc_sizes = scratch.materialize(
            row_sizes.groupBy(DOCUMENT_KEY).agg(F.count("*").alias("rows"))
        )
        agg_exprs = [F.sum(words).alias("source_size"), avg(words).alias("mean_size")]
        source_stats = scratch.materialize(doc_sizes.groupBy("source").agg(*agg_exprs))
        weighted = scratch.materialize(_with_weights(source_stats, weights))
        targets = scratch.materialize(_with_targets(weighted, budget, max_copies))
        doc_rates = _null_safe_join(doc_sizes, targets, ["source"], "inner")
        draw_sample = partial(_pivotal_sample, scratch, doc_sizes.count(), seed, fan_in)

        is_long = words > col("mean_size")
        selected_long = draw_sample(doc_rates.filter(is_long), rate % 1)
        residual_probs = scratch.materialize(
            _residual_probabilities(doc_rates, selected_long, ~is_long)
        )
        short_docs = _null_safe_join(
            doc_rates.filter(~is_long), residual_probs, ["source"], "inner"
        )
        selected = selected_long.union(draw_sample(short_docs, col("chance")))

        copies = (
            when(words > 0, floor(rate) + zero_if_null("extra"))
            .otherwise(0)
            .cast("int")
        )
        plan = _null_safe_join(doc_rates, selected, DOCUMENT_KEY, "left").withColumn(
            "copies", copies
        )
        sampled_words = (words * col("copies")).alias("taken")
        return materialize(
            plan.select(
                *DOCUMENT_KEY, "rows", "source_size", "target", "copies", sampled_words
            )
        )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count from ``plan_mix``, keeping the schema."""

    def build_join_key(size: Column) -> Column:
        return struct(
            "doc_id", xxhash64(col("source").cast("string"), size).alias("rest")
        )

    key_col = unique_column_name(docs, "key")
    copies_col = unique_column_name(docs, "copies")
    selected = plan.filter(col("copies") > 0)
    copy_counts = selected.select(
        build_join_key(col("size")).alias(key_col), col("copies").alias(copies_col)
    )
    joined = docs.withColumn(key_col, build_join_key(_word_count())).join(
        broadcast_if_small(copy_counts), key_col
    )
    replicated = joined.withColumn(copies_col, explode(sequence(lit(1), copies_col)))
    return replicated.drop(key_col, copies_col)


def _word_count() -> Column:
    return zero_if_null(regexp_count("text", lit(WORD_PATTERN))).cast("long")


def _total_words() -> Column:
    return col("size") * col("rows")


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality."""
    right_keys = {key: f"other_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(x)
        for x in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("A mix needs at least one weight, and no negative one")
    if isinstance(weights, Mapping):
        # Map keys cannot be null, so wrap each source name in an array, which can contain null.
        map_keys = array(*(array(lit(name).cast("string")) for name in weights))
        weight = try_element_at(map_from_arrays(map_keys, lit(values)), array("source"))
        return sources.withColumn("weight", zero_if_null(weight))
    single_group = sources.withColumn("corpus", lit(0))
    numbered = add_running_total(
        single_group, "corpus", [asc_nulls_last("source")], "place"
    )
    weight = get(lit(values), ((col("place") - 1) % len(values)).cast("int"))
    return numbered.select(*sources.columns, weight.alias("weight"))


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add ``target`` and ``rate`` by water-filling, redistributing excess to uncapped sources."""
    weight = col("weight")
    size = col("source_size")
    cap = max_copies * size
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = cap <= words_per_weight * weight
        remaining_words = budget * F.sum(size) - sum_where(is_capped, cap)
        allocation = try_divide(remaining_words, sum_where(~is_capped, weight))
        next_words_per_weight, next_n_capped = sources.agg(
            allocation, count_if(is_capped)
        ).first()
        if next_words_per_weight is None or next_n_capped <= n_capped:
            break
        words_per_weight = next_words_per_weight
        n_capped = next_n_capped
    target = least(cap.cast("double"), words_per_weight * weight)
    return sources.withColumns(
        {"target": target, "rate": zero_if_null(try_divide(target, size))}
    )


def _residual_probabilities(
    rated: DataFrame, selected: DataFrame, is_eligible: Column
) -> DataFrame:
    """Compute the inclusion probability eligible documents need to meet each source's target."""
    shortfall = col("rate") % 1 * F.sum(_total_words()) - sum_where(
        col("extra") == 1, _total_words()
    )
    probability = zero_if_null(
        try_divide(shortfall, sum_where(is_eligible, _total_words()))
    )
    by_source = _null_safe_join(rated, selected, DOCUMENT_KEY, "left").groupBy(
        "source", "rate"
    )
    return by_source.agg(
        least(greatest(probability, lit(0)), lit(1)).alias("chance")
    ).drop("rate")


def _pivotal_sample(
    scratch: ScratchDir,
    count: int,
    seed: int,
    fan_in: int,
    rated: DataFrame,
    chance: Column,
) -> DataFrame:
    """Sample the documents that get an ``extra`` copy, with inclusion probability ``chance``.

    ``count`` is an upper bound on the number of input documents per source. A candidate's ``mass``
    is its probability times its word count, and ``full`` is its mass at probability 1. The last
    undecided candidate of each source is selected if its probability is at least 0.5.
    """
    if fan_in < 2:
        raise ValueError("At least two documents must meet in a group")
    n_nodes = max(1, -(-count // fan_in))
    words = _total_words().cast("decimal(18)")
    scaled_prob = F.round(chance * RESOLUTION).cast("int")
    candidate = struct(
        xxhash64(lit(seed), *DOCUMENT_KEY).alias("lot"),
        struct(*DOCUMENT_KEY).alias("document"),
        (words * RESOLUTION).cast("decimal(30)").alias("full"),
        (words * scaled_prob).cast("decimal(30)").alias("mass"),
    )
    candidates = rated.select("source", candidate.alias("player")).filter(
        col("player.mass") > 0
    )
    candidates = candidates.withColumn("node", pmod("player.lot", n_nodes))

    selected_dfs = []
    while True:
        groups = candidates.groupBy("source", "node")
        outcomes = groups.agg(
            _run_pivotal_pass(collect_list("player")).alias("outcome")
        )
        level_results = scratch.materialize(
            outcomes.select("source", "node", "outcome.*")
        )
        selected_dfs.append(level_results.select(inline("winners")))
        if n_nodes == 1:
            break
        parent = floor(col("node") / fan_in).alias("node")
        candidates = level_results.select(
            "source", col("survivor").alias("player"), parent
        )
        n_nodes = -(-n_nodes // fan_in)
    rounded_up = level_results.filter(2 * col("survivor.mass") >= col("survivor.full"))
    selected_dfs.append(rounded_up.select("survivor.document.*"))
    return union_all(selected_dfs).withColumn("extra", lit(1))


def _run_pivotal_pass(candidates: Column) -> Column:
    """Reduce candidates pairwise to one undecided ``survivor`` and the selected ``winners``."""
    ordered = sort_array(candidates)
    initial_state = _pivotal_state(ordered[0], F.slice(ordered["document"], 1, 0))
    return aggregate(
        F.slice(ordered, 2, F.size(candidates)), initial_state, _pivotal_step
    )


def _pivotal_step(state: Column, second: Column) -> Column:
    """Transfer as much mass as possible in a random direction, with zero expected net transfer."""
    first = state["survivor"]

    def transferable_mass(donor: Column, recipient: Column) -> Column:
        return least(donor["mass"], recipient["full"] - recipient["mass"])

    def transfer_mass(donor: Column, recipient: Column) -> Column:
        total = donor["mass"] + recipient["mass"]
        donor_rejected = _pivotal_state(_with_mass(recipient, total), state["winners"])
        selected = concat(state["winners"], array(recipient["document"]))
        recipient_selected = _pivotal_state(
            _with_mass(donor, total - recipient["full"]), selected
        )
        return when(total >= recipient["full"], recipient_selected).otherwise(
            donor_rejected
        )

    gain = transferable_mass(second, first)
    loss = transferable_mass(first, second)
    first_receives = (
        hashed_uniform(0, first["lot"], second["lot"]) * (gain + loss) < loss
    )
    return when(first_receives, transfer_mass(second, first)).otherwise(
        transfer_mass(first, second)
    )


def _with_mass(candidate: Column, mass: Column) -> Column:
    return candidate.withField("mass", mass.cast("decimal(30)"))


def _pivotal_state(undecided: Column, selected: Column) -> Column:
    return struct(undecided.alias("survivor"), selected.alias("winners"))
