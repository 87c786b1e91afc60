"""Format conversations with tool calls as canonical JSON for training.

Logs record tool results in arrival order. In a training example, each result must follow
its call, and each call must follow the calls whose results it depends on. An argument references
such a result as ``{"$ref": "<call id>"}``.
"""

import graphlib
import hashlib
import json
from collections.abc import Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillworks.llm.json_values import (
    Schema,
    to_canonical_json,
    matches_schema,
    parse_json,
    require_supported_schema,
)
from tillworks.llm.runtime import make_arrow_udf, hint_shuffle_join, stored
from tillworks.operators.joins import lookup_join
from tillworks.operators.rows import union_all
from tillworks.operators.sequences import (
    SLICE_COLUMN,
    count_before,
    with_running_aggregates,
)

TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string>>"
FORMATTED_MESSAGE_SCHEMA = "json string, digest binary, calls array<struct<id: string, needs: array<string>, faults: array<string>>>"
CALL_KEY = ["conversation", "call_id"]
MAX_TOOL_BYTES = 64 * 1024**2


def format_conversations(
    messages: DataFrame, tools: Mapping[str, Schema], part_messages: int = 1000
) -> DataFrame:
    """Return one row per conversation part: ``conv_id``, ``part``, ``n_messages``, ``n_calls``, ``faults`` and ``json``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``, and optionally
    ``tool_calls`` (``id``, ``name``, ``arguments`` as JSON text) and ``tool_call_id`` (on messages
    with the role ``tool``). ``tools`` maps each tool name to the JSON Schema of its arguments.

    Messages are ordered by turn, except that a result directly follows the message containing its call.
    A message's calls, and therefore their results, are in topological order. A new ``part`` starts
    every ``part_messages`` logged messages, but a result stays in the same part as its call.

    No rows are dropped. ``faults`` lists a part's validation errors, and is empty if the part is valid
    for training: ``unknown_tool``, ``malformed_arguments``, ``invalid_arguments``,
    ``circular_reference``, ``unresolved_reference``, ``repeated_call_id``, ``missing_result``,
    ``repeated_result`` and ``orphan_result``. If calls or results share an id, only the first is linked.

    Null texts and roles become JSON nulls, and texts are never truncated. Null turns sort last, and
    ties are broken by message hash. Duplicate rows produce duplicate messages. Rows with a null
    ``conv_id`` form one conversation, and a null call id matches nothing. Empty input produces an
    empty result, and extra columns are ignored.
    """
    formatted = _format_messages(messages, tools)
    # Keep the JSON payload out of the shuffles until each message's position is known.
    numbered = _number_messages(formatted.drop("json"))
    calls = numbered.select(
        "conversation", "number", F.posexplode("calls").alias("step", "call")
    ).select(
        "conversation",
        F.col("call.id").alias("call_id"),
        F.struct("number", "step").alias("place"),
        "call",
    )
    results = numbered.where("is_result")
    # Aggregate both sides to one row per join key so that duplicate ids cannot fan out the join.
    first_calls = calls.groupBy(CALL_KEY).agg(F.min("place").alias("first_call"))
    first_results = results.groupBy(CALL_KEY).agg(F.min("number").alias("first_result"))
    links = hint_shuffle_join(
        stored(
            first_calls.join(hint_shuffle_join(first_results), CALL_KEY, "left"),
            "call-links",
        )
    )

    original_position = F.struct("number", F.lit(-1).alias("step"))
    is_linked = F.col("number") == F.col("first_result")
    result_error = F.when(F.isnull("first_call"), "orphan_result").when(
        ~is_linked, "repeated_result"
    )
    positioned_results = lookup_join(results, links, CALL_KEY).withColumns(
        {
            "place": F.when(is_linked, F.col("first_call")).otherwise(
                original_position
            ),
            "faults": F.array(result_error),
        }
    )
    non_results = numbered.where(~F.col("is_result")).withColumn(
        "place", original_position
    )
    positions = union_all([non_results, positioned_results]).select(
        "message_id", "place", "faults"
    )
    positioned_messages = formatted.withColumn("n_calls", F.array_size("calls")).join(
        hint_shuffle_join(positions), "message_id"
    )
    entries = union_all(
        [
            positioned_messages,
            _validate_calls(calls, links),
            _validate_references(calls, links),
        ]
    )

    ordered_json = F.sort_array(
        F.collect_list(F.when(F.isnotnull("json"), F.struct("place", "json")))
    )["json"]
    part = F.floor(F.col("place.number") / part_messages).alias("part")
    return entries.groupBy(F.col("conversation.conv_id").alias("conv_id"), part).agg(
        F.count("json").alias("n_messages"),
        F.sum("n_calls").alias("n_calls"),
        F.sort_array(
            F.array_distinct(F.array_compact(F.flatten(F.collect_set("faults"))))
        ).alias("faults"),
        F.concat(
            F.lit('{"messages":['), F.array_join(ordered_json, ","), F.lit("]}")
        ).alias("json"),
    )


def _validate_calls(calls: DataFrame, links: DataFrame) -> DataFrame:
    duplicate_id_error = F.when(
        F.col("place") != F.col("first_call"), "repeated_call_id"
    )
    missing_result_error = F.when(F.isnull("first_result"), "missing_result")
    errors = F.array_compact(
        F.concat("call.faults", F.array(duplicate_id_error, missing_result_error))
    ).alias("faults")
    return (
        lookup_join(calls, links, CALL_KEY)
        .select("conversation", "place", errors)
        .where(F.size("faults") > 0)
    )


def _validate_references(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Flag cross-message references that do not resolve to a call in an earlier message."""
    dependencies = calls.select(
        "conversation", "place", F.explode("call.needs").alias("call_id")
    )
    unresolved = lookup_join(dependencies, links, CALL_KEY).where(
        F.isnull("first_call") | (F.col("first_call") > F.col("place"))
    )
    return unresolved.select(
        "conversation", "place", F.array(F.lit("unresolved_reference")).alias("faults")
    )


def _format_messages(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Serialise each message as canonical JSON, with the metadata needed to link calls and results."""
    for schema in tools.values():
        require_supported_schema(schema)
    if len(json.dumps(dict(tools))) > MAX_TOOL_BYTES:
        raise ValueError("the tools' schemas are too large to broadcast")
    spark = messages.sparkSession
    broadcast_tools = spark.sparkContext.broadcast(dict(tools))
    result_type = to_arrow_type(StructType.fromDDL(FORMATTED_MESSAGE_SCHEMA))

    def format_batch(
        roles: pa.Array, texts: pa.Array, calls: pa.Array, call_ids: pa.Array
    ) -> pa.Array:
        rows = zip(
            *(column.to_pylist() for column in (roles, texts, calls, call_ids)),
            strict=True,
        )
        return pa.array(
            [_format_message(*row, broadcast_tools.value) for row in rows], result_type
        )

    def get_column_or_null(name: str, data_type: str) -> Column:
        return (
            F.col(name)
            if dict(messages.dtypes).get(name, "void") != "void"
            else F.lit(None).cast(data_type)
        )

    role = F.col("role").cast("string")
    text = F.make_valid_utf8(F.col("text").cast("string"))
    call_id = get_column_or_null("tool_call_id", "string").cast("string")
    formatted = messages.select(
        # Wrap the id in a struct to make the join key null-safe.
        F.struct("conv_id").alias("conversation"),
        F.struct(F.isnull("turn").alias("is_unknown"), "turn").alias("turn"),
        role.eqNullSafe("tool").alias("is_result"),
        call_id.alias("call_id"),
        make_arrow_udf(spark, format_batch, FORMATTED_MESSAGE_SCHEMA)(
            role, text, get_column_or_null("tool_calls", TOOL_CALLS_SCHEMA), call_id
        ).alias("message"),
    )
    with_ids = formatted.select(
        "*", "message.*", F.monotonically_increasing_id().alias("message_id")
    )
    return stored(with_ids.drop("message"), "messages")


def _number_messages(messages: DataFrame) -> DataFrame:
    """Assign each message a sequence ``number`` within its conversation, which may span many partitions."""
    partitioned = messages.withColumn(SLICE_COLUMN, F.spark_partition_id())
    partitioned = partitioned.repartitionByRange(
        "conversation", "turn", "digest", SLICE_COLUMN
    )
    sliced = stored(
        partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id()), "sliced-messages"
    )
    numbered = with_running_aggregates(
        sliced, ["conversation"], ["turn", "digest"], {"number": count_before()}
    )
    return stored(numbered.drop("turn", "digest", SLICE_COLUMN), "numbered-messages")


def _format_message(
    role: str | None,
    text: str | None,
    calls: list[dict | None] | None,
    call_id: str | None,
    tools: dict[str, Schema],
) -> tuple[str, bytes, list[dict]]:
    sorted_calls = _topological_sort(
        [_parse_and_validate_call(call or {}, tools) for call in calls or ()]
    )
    message: dict[str, Any] = {"role": role, "content": text}
    if sorted_calls:
        message["tool_calls"] = [
            {key: call[key] for key in ("id", "name", "arguments")}
            for call in sorted_calls
        ]
    if call_id is not None:
        message["tool_call_id"] = call_id
    serialised = to_canonical_json(message)
    return serialised, hashlib.sha256(serialised.encode()).digest()[:12], sorted_calls


def _parse_and_validate_call(call: dict, tools: dict[str, Schema]) -> dict:
    """Return the call with its parsed arguments, referenced call ids (``needs``) and validation errors (``faults``)."""
    name = call.get("name")
    arguments = call.get("arguments")
    errors = [] if name in tools else ["unknown_tool"]
    try:
        arguments = parse_json("{}" if arguments is None else arguments)
    except ValueError:
        errors.append("malformed_arguments")
    if not errors and not matches_schema(
        arguments, tools[name], stands_for_any=_is_reference
    ):
        errors.append("invalid_arguments")
    dependencies = sorted(set(_extract_references(arguments)))
    return {
        "id": call.get("id"),
        "name": name,
        "arguments": arguments,
        "needs": dependencies,
        "faults": errors,
    }


def _is_reference(value: Any) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get("$ref"), str)
    )


def _extract_references(value: Any) -> Iterator[str]:
    if _is_reference(value):
        yield value["$ref"]
    elif isinstance(value, dict | list):
        for child in value.values() if isinstance(value, dict) else value:
            yield from _extract_references(child)


def _topological_sort(calls: list[dict]) -> list[dict]:
    """Sort a message's calls by dependency level, then log order. If there is a cycle, flag it and keep log order.

    Updates each call's ``needs`` in place to keep only ids that are not defined in this message.
    """
    index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    sorter = graphlib.TopologicalSorter()
    for index, call in enumerate(calls):
        sorter.add(
            index,
            *(index_by_id[dep_id] for dep_id in call["needs"] if dep_id in index_by_id),
        )
        call["needs"] = [
            dep_id for dep_id in call["needs"] if dep_id not in index_by_id
        ]
    try:
        sorter.prepare()
    except graphlib.CycleError:
        calls[0]["faults"].append("circular_reference")
        return calls
    ordered = []
    while ready := sorted(sorter.get_ready()):
        ordered += [calls[index] for index in ready]
        sorter.done(*ready)
    return ordered
