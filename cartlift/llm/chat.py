"""Format tool-calling conversations as canonical JSON using built-in Spark functions.

The input log has one row per message: ``conv_id``, ``turn``, ``role`` and ``text``. A message may
also have ``tool_calls`` of type ``CALLS_TYPE``, or be the result of the call in ``tool_call_id``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_repeat,
    array_size,
    array_sort,
    arrays_overlap,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    floor,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    try_parse_json,
    when,
    zip_with,
)

from cartlift.llm.corpus import let
from cartlift.llm.json_schema import find_violations
from cartlift.operators.joins import union_all
from cartlift.operators.ordering import add_running_total
from cartlift.session import enable_skew_handling
from cartlift.sources.storage import materialize

CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
CALL_KEY = ["conversation", "call_id"]
NULLS_LAST_SENTINEL = 2**63 - 1

Tools = Mapping[str, Mapping]


def format_conversations(
    log: DataFrame, tools: Tools, max_messages: int = 1000
) -> DataFrame:
    """Return each conversation's ``chat`` as ``{"messages":[...]}``, with its sorted ``problems``.

    Messages come from ``link_tool_calls``. Conversations longer than ``max_messages`` are split
    into rows with a 0-based ``part`` index, so a long conversation is never held in memory at once.
    """
    messages = link_tool_calls(log, tools)
    numbered = add_running_total(
        messages, "conversation", ["place", "message"], "number"
    )
    part = floor((col("number") - 1) / max_messages).alias("part")
    sorted_json = sort_array(collect_list(struct("number", "message")))["message"]
    parts = numbered.groupBy("conversation", "conv_id", part).agg(
        count("*").alias("n_messages"),
        count_if("is_call").alias("n_calls"),
        array_sort(array_distinct(flatten(collect_set("problems")))).alias("problems"),
        concat(lit('{"messages":['), array_join(sorted_json, ","), lit("]}")).alias(
            "chat"
        ),
    )
    return parts.drop("conversation")


def link_tool_calls(log: DataFrame, tools: Tools) -> DataFrame:
    """Return one canonical JSON ``message`` per text, call and result, with sort key ``place``.

    Messages sort by turn, nulls last. Within a turn, text comes first, then calls in topological
    order of ``depends_on``. A result immediately follows its call, regardless of its position in
    the log. Remaining ties are broken by the JSON, which has sorted keys, no spaces and no trailing
    zeros, including in the arguments.

    No rows are dropped: duplicates and nulls are preserved, and rows with a null ``conv_id`` form
    one conversation. Validation errors are listed in ``problems``:

    * ``unknown_tool``, ``malformed_arguments`` (kept as a string), or violations of the tool's
      JSON schema in ``tools``, such as ``search:$.limit:maximum``;
    * ``missing_call_id``, ``repeated_call_id`` (results are linked to the first such call),
      ``missing_result``, ``repeated_result`` and ``orphan_result`` (kept in its original turn);
    * ``dependency_cycle`` (sorted last in its turn) and ``unmet_dependency`` (the dependency is
      missing or in a later turn).
    """
    enable_skew_handling(log.sparkSession)
    normalized = _normalize(log)
    is_result = col("call_id").isNotNull() | col("role").eqNullSafe("tool")
    calls = _explode_and_order_calls(normalized)
    results = normalized.filter(is_result)
    links = materialize(_join_calls_to_results(calls, results)).hint("shuffle_hash")
    texts = normalized.filter(
        ~is_result & (col("text").isNotNull() | (size("calls") == 0))
    )
    return union_all(
        [
            _build_messages(
                texts, _sort_key(), {"content": col("text"), "role": col("role")}
            ),
            _call_messages(
                _validate_arguments(calls, tools).join(links, CALL_KEY, "left")
            ),
            _result_messages(results.join(links, CALL_KEY, "left")),
        ]
    )


def _normalize(log: DataFrame) -> DataFrame:
    def col_or_null(name: str, data_type: str) -> Column:
        return (col(name) if name in log.columns else lit(None)).cast(data_type)

    calls = coalesce(col_or_null("tool_calls", CALLS_TYPE), array().cast(CALLS_TYPE))
    return log.select(
        to_json(array("conv_id")).alias("conversation"),
        "conv_id",
        coalesce(col("turn").cast("long"), lit(NULLS_LAST_SENTINEL)).alias("turn"),
        "role",
        "text",
        array_compact(calls).alias("calls"),
        col_or_null("tool_call_id", "string").alias("call_id"),
    )


def _sort_key(
    level: Column | int = 0, index: Column | int = 0, call_id: Column | str = ""
) -> Column:
    return struct(
        col("turn"),
        lit(level).cast("long").alias("level"),
        lit(index).alias("index"),
        lit(call_id).alias("call_id"),
        lit(False).alias("is_result"),
    )


def _explode_and_order_calls(df: DataFrame) -> DataFrame:
    """Explode to one row per call, with its topological ``level`` and sort key ``place``."""
    calls_with_levels = arrays_zip(
        col("calls").alias("call"), _topological_levels(col("calls")).alias("level")
    )
    keys = ["conversation", "conv_id", "turn", "role"]
    calls = df.select(*keys, posexplode(calls_with_levels).alias("index", "entry"))
    call_id = col("entry.call.id")
    level = col("entry.level")
    sort_key = _sort_key(
        coalesce(level, lit(NULLS_LAST_SENTINEL)), col("index"), call_id
    )
    return calls.select(
        *keys, "entry.call.*", level, sort_key.alias("place")
    ).withColumnRenamed("id", "call_id")


def _topological_levels(calls: Column) -> Column:
    """Compute the topological level of each call in a message using Kahn's algorithm.

    The level is the first iteration in which a call has no pending dependencies. It is null for
    calls that are part of a cycle or depend on one.
    """
    dependency_ids = array_distinct(flatten(array_compact(calls["depends_on"])))

    def run_iteration(levels: Column, iteration: Column) -> Column:
        def assign_levels(blocking_ids: Column) -> Column:
            def resolve_level(call: Column, level: Column) -> Column:
                is_blocked = arrays_overlap(
                    call["depends_on"], blocking_ids
                ).eqNullSafe(True)
                return coalesce(level, when(~is_blocked, iteration))

            return zip_with(calls, levels, resolve_level)

        pending_ids = F.filter(calls["id"], lambda _, index: levels[index].isNull())
        return let(array_intersect(pending_ids, dependency_ids), assign_levels)

    initial_levels = array_repeat(lit(None).cast("int"), size(calls))
    # Each level after the first needs one more distinct dependency, which bounds the iterations.
    iterations = sequence(lit(1), 1 + least(size(dependency_ids), size(calls)))
    return aggregate(iterations, initial_levels, run_iteration)


def _join_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row per call id. Both sides are pre-aggregated so duplicate ids cannot fan out."""
    first_calls = calls.groupBy(CALL_KEY).agg(
        F.min(struct("place", "name")).alias("first"), count("*").alias("n_calls")
    )
    result_counts = results.groupBy(CALL_KEY).agg(count("*").alias("n_results"))
    dependencies = calls.select(
        "conversation",
        explode("depends_on").alias("call_id"),
        col("call_id").alias("needed_by"),
        "turn",
    )
    unmet_counts = (
        dependencies.join(first_calls.hint("shuffle_hash"), CALL_KEY, "left")
        .filter(col("first").isNull() | (col("first.place.turn") > col("turn")))
        .groupBy("conversation", col("needed_by").alias("call_id"))
        .agg(count("*").alias("n_unmet"))
    )
    joined = first_calls.join(result_counts.hint("shuffle_hash"), CALL_KEY, "left")
    return joined.join(unmet_counts.hint("shuffle_hash"), CALL_KEY, "left")


def _validate_arguments(calls: DataFrame, tools: Tools) -> DataFrame:
    """Parse ``arguments`` as a variant; add ``is_malformed`` and ``broken`` (schema violations)."""
    name, value = col("name"), col("value")
    # The parser stops after the first value, so wrap the input in brackets to detect trailing text.
    bracketed = concat(lit("["), coalesce("arguments", lit("{}")), lit("]"))
    values = try_parse_json(bracketed).try_cast("array<variant>")
    parsed = calls.withColumn(
        "value", let(values, lambda x: when(array_size(x) == 1, x[0]))
    )

    checks = [
        when(name == x, find_violations(value, tools[x], f"{x}:$")) for x in tools
    ]
    validation_cols = {
        "arguments": coalesce(value, col("arguments").cast("variant")),
        "is_malformed": value.isNull(),
        "broken": coalesce(*checks, lit(["unknown_tool"])),
    }
    return parsed.withColumns(validation_cols).drop("value")


def _call_messages(calls: DataFrame) -> DataFrame:
    call = struct("arguments", col("call_id").alias("id"), "name")
    checks = {
        "malformed_arguments": col("is_malformed"),
        "missing_call_id": col("call_id").isNull(),
        "repeated_call_id": col("n_calls") > 1,
        "missing_result": col("n_results").isNull(),
        "dependency_cycle": col("level").isNull(),
        "unmet_dependency": col("n_unmet") > 0,
    }
    fields = {"role": col("role"), "tool_call": call}
    return _build_messages(
        calls, col("place"), fields, concat(_failed_check_names(checks), "broken")
    )


def _result_messages(results: DataFrame) -> DataFrame:
    sort_key = coalesce("first.place", _sort_key(NULLS_LAST_SENTINEL)).withField(
        "is_result", lit(True)
    )
    fields = {
        "content": col("text"),
        "name": col("first.name"),
        "role": lit("tool"),
        "tool_call_id": col("call_id"),
    }
    checks = {
        "orphan_result": col("first").isNull(),
        "repeated_result": col("n_results") > 1,
    }
    return _build_messages(results, sort_key, fields, _failed_check_names(checks))


def _failed_check_names(checks: Mapping[str, Column]) -> Column:
    names = array(*(when(has_failed, name) for name, has_failed in checks.items()))
    return array_compact(names.cast("array<string>"))


def _build_messages(
    df: DataFrame,
    sort_key: Column,
    fields: Mapping[str, Column],
    problems: Column | None = None,
) -> DataFrame:
    sorted_fields = struct(*(fields[name].alias(name) for name in sorted(fields)))
    return df.select(
        "conversation",
        "conv_id",
        sort_key.alias("place"),
        lit("tool_call" in fields).alias("is_call"),
        to_json(sorted_fields, {"ignoreNullFields": "false"}).alias("message"),
        (_failed_check_names({}) if problems is None else problems).alias("problems"),
    )
