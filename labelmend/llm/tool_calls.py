"""Formats chats with tool use: links calls to results, then orders, validates and serialises them.

=========  ===============================================================================
messages   ``conv_id``, ``turn``, ``role``, ``text``
calls      ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments`` (JSON), ``depends_on``
results    ``conv_id``, ``call_id``, ``content``
=========  ===============================================================================

A call is made during its turn, before that turn's message. ``depends_on`` lists the ids of
the calls whose results it uses. Other columns of the three tables are ignored.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmend.core.joins import lookup_join
from labelmend.core.ranking import add_row_numbers
from labelmend.llm import json_values, tables
from labelmend.llm.call_order import MAX_LOCAL_GRAPH_SIZE, compute_topological_levels

ENTRIES_PER_PART = 512

_MESSAGE = "message"
_CALL = "tool_call"
_RESULT = "tool_result"
_NULL_TURN_SORT_KEY = 2**63 - 1
_ROWS_PER_BATCH = 256


def link_calls(
    calls: DataFrame,
    results: DataFrame,
    schemas: Mapping[str, Mapping],
    max_local_graph_size: int = MAX_LOCAL_GRAPH_SIZE,
) -> DataFrame:
    """Join each distinct ``call`` to its ``result`` and add ``turn``, ``level`` and ``errors``.

    ``level`` is the call's topological level within its turn, or null if the call is in or depends
    on a cycle. Valid JSON arguments are canonicalised and validated against the tool's JSON Schema
    in ``schemas``. Invalid rows are kept, with their error codes in ``errors``. Duplicate rows are
    removed. A null ``call_id`` never matches, while a null ``conv_id`` is a regular conversation.

    An id with one call and one result produces one row. Different calls or results with the same id
    are a conflict, and each gets its own flagged row. Results inherit the turn and level of their
    call. If the id has several calls, the match is ambiguous and its results get a null turn.
    """
    for schema in schemas.values():
        json_values.require_supported_schema(schema)
    deps = F.sort_array(
        F.array_distinct(F.array_compact(F.coalesce("depends_on", F.array())))
    )
    turn = F.col("turn").cast("long").alias("turn")
    keyed_calls = _key_by_call_id(
        calls, F.struct(turn, "name", "arguments", deps.alias("needs")), "call"
    )
    keyed_results = _key_by_call_id(results, F.struct("content"), "result")
    validation = _validate_arguments(schemas)
    with tables.workspace(calls.sparkSession) as materialize:
        ids = _aggregate_by_id(
            keyed_calls, "call", F.min(_turn_sort_key()).alias("first_turn")
        )
        ids = ids.join(
            _aggregate_by_id(keyed_results, "result").hint("shuffle_hash"), "id", "full"
        )
        ids = materialize(
            ids.withColumns({"turn": F.col("call.turn"), "checked": validation})
        )
        conflicts = materialize(
            _find_id_conflicts(keyed_calls, keyed_results, ids).withColumn(
                "checked", validation
            )
        )
        linked = ids.filter("call IS NOT NULL OR result IS NOT NULL")
        linked = linked.withColumn("node", _node_id(F.col("id.call_id")))
        linked = linked.unionByName(conflicts, allowMissingColumns=True)
        dependencies = materialize(
            _resolve_dependencies(linked.filter("call IS NOT NULL"), ids)
        )
        edges = _build_dependency_edges(
            dependencies, conflicts.filter("call IS NOT NULL")
        )
        levels = compute_topological_levels(edges, materialize, max_local_graph_size)
        unmet = dependencies.filter("first_turn IS NULL OR turn < first_turn").select(
            "node"
        )
        with_levels = (
            linked.join(levels.withColumn("waits", F.lit(True)), "node", "left")
            .join(unmet.distinct().withColumn("is_unmet", F.lit(True)), "node", "left")
            .withColumn("level", F.when(F.col("waits"), F.col("level")).otherwise(0))
        )
        call = F.col("call").withField("arguments", F.col("checked.arguments"))
        call = call.withField("is_json", F.col("checked.is_json")).alias("call")
        columns = [
            "id.conv_id",
            "id.call_id",
            call,
            "result",
            "turn",
            "level",
            _errors_column(),
        ]
        return tables.materialize_result(with_levels.select(*columns), "linked-calls")


def format_chats(
    messages: DataFrame,
    linked_calls: DataFrame,
    entries_per_part: int = ENTRIES_PER_PART,
) -> DataFrame:
    """Serialise each chat to canonical ``json``, with ``n_messages``, ``n_calls`` and ``n_faulty``.

    Entries are sorted by turn (nulls last), then by level and call id, with each call before its
    result. Ties between messages are broken by role and text. Null texts and duplicate messages are
    preserved. To bound task memory, a conversation with more than ``entries_per_part`` entries is
    split into several rows with the same ``conv_id``, numbered by ``part`` from 0.
    """
    entries = _assign_parts(_build_entries(messages, linked_calls), entries_per_part)
    kind = F.col("entry.kind")
    parts = entries.groupBy("conversation", "part").agg(
        F.count_if(kind == _MESSAGE).alias("n_messages"),
        F.count_if(kind == _CALL).alias("n_calls"),
        F.count_if(F.size("entry.errors") > 0).alias("n_faulty"),
        F.sort_array(F.collect_list("entry")).alias("entries"),
    )
    json_col = F.arrow_udf(_serialise, "string")("entries").alias("json")
    return parts.select(
        "conversation.conv_id", "part", json_col, "n_messages", "n_calls", "n_faulty"
    )


def _key_by_call_id(df: DataFrame, value: Column, value_name: str) -> DataFrame:
    null_id_hash = F.when(
        F.isnull("call_id"), F.xxhash64(F.lit(value_name), F.to_json(value))
    ).alias("apart")
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    return df.select(
        F.struct(conv_id, "call_id", null_id_hash).alias("id"), value.alias(value_name)
    )


def _aggregate_by_id(
    keyed_df: DataFrame, value_name: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per id with a conflict flag and its unique value (null on conflict)."""
    has_conflict = F.min(value_name) != F.max(value_name)
    unique_value = F.when(~has_conflict, F.min(value_name))
    return keyed_df.groupBy("id").agg(
        unique_value.alias(value_name),
        has_conflict.alias(f"{value_name}_conflicts"),
        *extra_aggs,
    )


def _find_id_conflicts(
    keyed_calls: DataFrame, keyed_results: DataFrame, ids: DataFrame
) -> DataFrame:
    """Return one row per distinct call or result that conflicts with another of the same id."""

    def select_conflicts(keyed_df: DataFrame, value_name: str) -> DataFrame:
        conflict_ids = ids.select("id", "turn", "call_conflicts", "result_conflicts")
        conflict_ids = tables.broadcast_if_small(
            conflict_ids.filter(f"{value_name}_conflicts"), "id.call_id"
        )
        return keyed_df.join(conflict_ids, "id").distinct()

    node = _node_id(F.col("id.call_id"))
    call_cols = {
        "turn": F.col("call.turn"),
        "node": F.concat(node, F.sha2(F.to_json("call"), 256)),
    }
    calls = select_conflicts(keyed_calls, "call").withColumns(call_cols)
    # Only a result with a unique call needs that call's node id. Salt the others to avoid skew.
    salt = F.when(F.col("call_conflicts").eqNullSafe(False), "").otherwise(
        F.hex(F.hash("result"))
    )
    results = select_conflicts(keyed_results, "result").withColumn(
        "node", F.concat(node, salt)
    )
    return calls.unionByName(results, allowMissingColumns=True)


def _node_id(call_id: Column) -> Column:
    """Encode conversation and call id as one string key, keeping rows with null ids distinct."""
    null_id_hash = F.when(call_id.isNull(), F.col("id.apart"))
    return F.to_json(
        F.struct("id.conv_id", call_id.alias("call_id"), null_id_hash.alias("apart"))
    )


def _turn_sort_key() -> Column:
    return F.coalesce("call.turn", F.lit(_NULL_TURN_SORT_KEY))


def _graph_id() -> Column:
    return F.xxhash64("id.conv_id", _turn_sort_key()).alias("graph")


def _resolve_dependencies(calls: DataFrame, ids: DataFrame) -> DataFrame:
    """Return each dependency with the caller's turn and the target's ``first_turn``, if any."""
    dependencies = calls.withColumn("needed", F.explode("call.needs")).select(
        _graph_id(),
        "node",
        _node_id(F.col("needed")).alias("needs"),
        _turn_sort_key().alias("turn"),
        F.col("needed").eqNullSafe(F.col("id.call_id")).alias("is_own_id"),
    )
    targets = ids.filter("first_turn IS NOT NULL").select(
        _node_id(F.col("id.call_id")).alias("needs"),
        "first_turn",
        F.col("call_conflicts").alias("is_reused"),
    )
    return dependencies.join(targets, "needs", "left")


def _build_dependency_edges(
    dependencies: DataFrame, conflicting_calls: DataFrame
) -> DataFrame:
    """Build the edges of each turn's dependency graph.

    A dependency on a reused id covers all calls with that id in the same turn. These edges go
    through one hub node to avoid a many-to-many join. A call that depends on its own id refers to
    an earlier turn's call, if there is one.
    """
    direct_edges = dependencies.filter("NOT is_reused AND turn = first_turn")
    direct_edges = direct_edges.select("graph", "node", "needs")
    if conflicting_calls.isEmpty():
        return direct_edges
    hub_id = F.concat(_node_id(F.col("id.call_id")), _turn_sort_key())
    from_hubs = conflicting_calls.select(
        _graph_id(), hub_id.alias("node"), F.col("node").alias("needs")
    )
    to_hubs = (
        dependencies.filter("is_reused AND NOT (is_own_id AND first_turn < turn)")
        .select("graph", "node", F.concat("needs", "turn").alias("needs"))
        .join(
            conflicting_calls.select(hub_id.alias("needs")).distinct(), "needs", "semi"
        )
    )
    return direct_edges.unionByName(to_hubs).unionByName(from_hubs)


def _validate_arguments(schemas: Mapping[str, Mapping]) -> Column:
    def validate_call(
        name: str | None, arguments: str | None
    ) -> tuple[str | None, bool, list[str]]:
        tool_errors = [] if name in schemas else ["unknown_tool"]
        try:
            value = json_values.parse_json(arguments or "")
        except ValueError:
            return arguments, False, [*tool_errors, "invalid_json"]
        violations = json_values.iter_violations(value, schemas.get(name, True))
        return json_values.canonical(value), True, [*tool_errors, *violations]

    def validate_batch(names: pa.Array, arguments: pa.Array) -> pa.Array:
        fields = {
            "arguments": pa.string(),
            "is_json": pa.bool_(),
            "errors": pa.list_(pa.string()),
        }
        return pa.array(
            map(validate_call, names.to_pylist(), arguments.to_pylist()),
            pa.struct(fields),
        )

    udf = F.arrow_udf(
        validate_batch, "arguments string, is_json boolean, errors array<string>"
    )
    return udf("call.name", "call.arguments")


def _errors_column() -> Column:
    conditions = {
        "missing_id": F.isnull("id.call_id"),
        "missing_call": F.isnull("call_conflicts"),
        "missing_result": F.isnull("result_conflicts"),
        "conflicting_calls": F.col("call_conflicts"),
        "conflicting_results": F.col("result_conflicts"),
        "unmet_dependency": F.isnotnull("call") & F.col("is_unmet"),
        "cycle": F.isnotnull("call") & F.isnull("level"),
    }
    link_errors = F.array_compact(
        F.array(*(F.when(cond, code) for code, cond in conditions.items()))
    )
    argument_errors = F.when(F.isnotnull("call"), F.col("checked.errors")).otherwise(
        F.array()
    )
    return F.concat(link_errors, argument_errors).alias("errors")


def _build_entries(messages: DataFrame, linked_calls: DataFrame) -> DataFrame:
    """Union messages, calls and results as structs that sort in conversation order."""
    message_rows = messages.select(
        "conv_id", "turn", F.lit(_MESSAGE).alias("kind"), "role", "text"
    )
    sort_cols = ["conv_id", "turn", "level", "call_id"]
    call_rows = linked_calls.filter("call IS NOT NULL").select(
        *sort_cols,
        F.lit(_CALL).alias("kind"),
        F.col("call.arguments").alias("text"),
        *("errors", "call.name", "call.needs", "call.is_json"),
    )
    result_rows = linked_calls.filter("result IS NOT NULL").select(
        *sort_cols,
        F.lit(_RESULT).alias("kind"),
        F.col("result.content").alias("text"),
        F.when(F.isnull("call"), F.col("errors")).alias("errors"),
    )
    entry = F.struct(
        F.coalesce("turn", F.lit(_NULL_TURN_SORT_KEY)).alias("turn"),
        (F.col("kind") == _MESSAGE).alias("is_message"),
        F.coalesce("level", F.lit(_NULL_TURN_SORT_KEY)).alias("level"),
        *"call_id kind role name text is_json needs errors".split(),
    )
    rows = message_rows.unionByName(call_rows, allowMissingColumns=True)
    rows = rows.unionByName(result_rows, allowMissingColumns=True)
    return rows.select(F.struct("conv_id").alias("conversation"), entry.alias("entry"))


def _assign_parts(entries: DataFrame, part_size: int) -> DataFrame:
    """Add a ``part`` number to each entry. Only long conversations need a global sort."""
    counts = entries.groupBy("conversation").count().filter(F.col("count") > part_size)
    long_chats = tables.broadcast_if_small(
        tables.materialize_result(counts.drop("count"), "long-chats")
    )
    short_entries = entries.join(long_chats, "conversation", "anti").withColumn(
        "part", F.lit(0).cast("long")
    )
    if long_chats.isEmpty():
        return short_entries
    # A unique tiebreaker lets duplicate entries spread across range partitions, avoiding skew.
    long_entries = entries.join(long_chats, "conversation").withColumn(
        "copy", F.monotonically_increasing_id()
    )
    long_entries = tables.materialize_result(
        long_entries.withColumn("key", F.to_json("conversation")), "long-entries"
    )
    numbered = add_row_numbers(long_entries, ["key", "entry", "copy"], "number")
    offsets = numbered.groupBy("key").agg(F.min("number").alias("first"))
    part = F.expr(f"(number - first) div {part_size}").alias("part")
    with_offsets = lookup_join(numbered, offsets, "key", row_id="number")
    return short_entries.unionByName(with_offsets.select("conversation", "entry", part))


def _serialise(chats: pa.Array) -> pa.Array:
    chunks = [pa.array([], pa.string())]
    for start in range(0, len(chats), _ROWS_PER_BATCH):
        batch = chats.slice(start, _ROWS_PER_BATCH).to_pylist()
        records = ({"messages": list(map(_entry_to_dict, chat))} for chat in batch)
        chunks.append(pa.array(map(json_values.canonical, records), pa.string()))
    return pa.concat_arrays(chunks)


def _entry_to_dict(entry: dict) -> dict:
    if entry["kind"] == _MESSAGE:
        return {"role": entry["role"], "content": entry["text"]}
    record = {"role": entry["kind"], "id": entry["call_id"]}
    if entry["errors"]:
        record["errors"] = entry["errors"]
    if entry["kind"] == _RESULT:
        return record | {"content": entry["text"]}
    record |= {"name": entry["name"], "depends_on": entry["needs"]}
    if entry["is_json"]:
        return record | {"arguments": json.loads(entry["text"])}
    return record | {"raw_arguments": entry["text"]}
