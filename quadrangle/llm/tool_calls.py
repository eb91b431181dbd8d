"""Convert chat logs with tool calls into canonical training conversations.

A log has rows of ``conv_id, turn, role, text``. An assistant message may contain any number of calls::

    <tool_call>{"id": "b", "name": "book", "arguments": {"seats": 2}, "depends_on": ["a"]}</tool_call>

A message with the role ``tool`` holds one result, ``{"id": "b", "content": ...}``, logged on arrival.
Calls and results are hash-joined on conversation and call id. Each assistant message is then followed by
its calls in topological order, and each call by its result. All other messages stay in turn order.
"""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrangle.llm.argument_schemas import schema_violations
from quadrangle.llm.corpus import or_empty
from quadrangle.llm.frames import let
from quadrangle.operators.joins import lookup_join, union_all, with_group_totals
from quadrangle.operators.ordering import number_rows_per_group
from quadrangle.sources.scratch import materialize

_TOOL_CALL_PATTERN = r"(?s)<tool_call>(.*?)(?:</tool_call>|\z)"
_CALL_KEY = ["conv_id", "call_id"]

ToolSchemas = Mapping[str, Mapping[str, Any]]


def link_tool_calls(messages: DataFrame, tools: ToolSchemas) -> DataFrame:
    """Return one ``conv_id, place, kind, problems, json`` row per message, call and result.

    ``tools`` maps each tool to the JSON Schema of its arguments. ``place`` is the sort key, and ``json`` is
    minified with recursively sorted keys. Invalid records are kept and flagged in ``problems``:

    * ``malformed``: a call or result that is not a JSON object with an id; its text is kept as ``raw``;
    * ``unknown_tool``, or ``<keyword> <path>`` for each schema violation in the arguments;
    * ``duplicate_id`` and ``duplicate_result``: every occurrence after the first; only the first is linked;
    * ``unanswered`` calls, and ``orphan`` results, which stay at their turn and are not flagged as duplicates;
    * ``unknown_dependency``: a dependency that matches no call in the same or an earlier turn;
    * ``cyclic``: a call that is part of a dependency cycle or depends on one. These sort last in their message.

    Null ids form one conversation, null turns sort first, a null role becomes ``unknown`` and null text is
    treated as empty. Ties on turn are broken by a hash, and duplicate rows are preserved. Texts are never
    truncated, other columns are ignored, and empty input produces empty output.
    """
    role = F.coalesce("role", F.lit("unknown"))
    normalized = messages.select(
        "conv_id",
        F.col("turn").cast("bigint"),
        role.alias("role"),
        or_empty("text").alias("text"),
    )
    calls = materialize(
        _extract_calls(
            normalized.filter("role = 'assistant' AND contains(text, '<tool_call>')"),
            tools,
        )
    )
    results = materialize(_extract_results(normalized.filter("role = 'tool'")))
    first_calls = _first_occurrences(calls, "call_place")
    first_results = _first_occurrences(results, "result_place")
    call_result_pairs = lookup_join(first_calls, first_results, _CALL_KEY, "left").hint(
        "shuffle_hash"
    )

    def join_pairs(df: DataFrame) -> DataFrame:
        return lookup_join(df, call_result_pairs, _CALL_KEY, "left")

    dependencies = calls.select(
        "conv_id", "place", F.explode("depends_on").alias("call_id")
    )
    resolved = lookup_join(dependencies, first_calls, _CALL_KEY, "left")
    unmet = (
        resolved.filter("call_place IS NULL OR call_place.turn > place.turn")
        .select("conv_id", "place")
        .distinct()
    )
    sort_key = F.col("place")
    has_id = F.col("call_id").isNotNull()

    call_records = _with_problems(
        lookup_join(
            join_pairs(calls),
            unmet.withColumn("is_unmet", F.lit(True)),
            ["conv_id", "place"],
            "left",
        ),
        duplicate_id=sort_key != F.col("call_place"),
        unanswered=has_id & F.col("result_place").isNull(),
        unknown_dependency=F.col("is_unmet"),
    )
    result_records = _with_problems(
        join_pairs(results),
        orphan=has_id & F.col("call_place").isNull(),
        duplicate_result=sort_key != F.col("result_place"),
    )
    after_call_key = F.when(
        sort_key == F.col("result_place"),
        F.col("call_place").withField("is_result", F.lit(True)),
    )
    result_records = result_records.withColumn(
        "place", after_call_key.otherwise(sort_key)
    )

    content = F.when(
        F.col("role") == "assistant", F.regexp_replace("text", _TOOL_CALL_PATTERN, "")
    ).otherwise(F.col("text"))
    message_records = normalized.filter("role != 'tool'").withColumns(
        {
            "place": _sort_key(),
            "problems": F.array().cast("array<string>"),
            "json": F.to_json(F.struct(content.alias("content"), "role")),
        }
    )
    records_by_kind = {
        "message": message_records,
        "call": call_records,
        "result": result_records,
    }
    return union_all(
        df.select("conv_id", "place", F.lit(kind).alias("kind"), "problems", "json")
        for kind, df in records_by_kind.items()
    )


def format_conversations(
    messages: DataFrame, tools: ToolSchemas, messages_per_part: int | None = None
) -> DataFrame:
    """Deduplicate the output of ``link_tool_calls`` and serialise it as ``{"messages":[...]}``.

    Returns ``conv_id, part, n_messages, n_calls, problems, valid, json``. By default a conversation is one row with
    ``part`` 0 and must fit in a single task's memory. For larger conversations, set ``messages_per_part`` to split
    them into parts of roughly that size. Splits occur only at message boundaries, so every call stays with its
    result. ``problems`` and ``valid`` always describe the whole conversation.
    """
    records = link_tool_calls(messages, tools)
    if messages_per_part is None:
        return _serialise_parts(records.withColumn("part", F.lit(0).cast("bigint")))

    numbered = number_rows_per_group(
        records.distinct(), ["conv_id"], ["place"], "n"
    ).select("*", "place.turn", "place.tie_break")
    with_message_start = with_group_totals(
        numbered, ["conv_id", "turn", "tie_break"], opening=F.min("n")
    )
    bucketed = materialize(
        with_message_start.withColumn(
            "slot", F.expr(f"(opening - 1) div {messages_per_part}")
        )
    )
    parts = number_rows_per_group(
        bucketed.select("conv_id", "slot").distinct(), ["conv_id"], ["slot"], "part"
    )
    problems = bucketed.select("conv_id", F.explode_outer("problems").alias("problem"))
    parts_with_problems = lookup_join(
        parts,
        problems.groupBy("conv_id").agg(F.collect_set("problem").alias("problems")),
        ["conv_id"],
    )
    part_records = lookup_join(
        bucketed.drop("problems"), parts_with_problems, ["conv_id", "slot"]
    )
    return _serialise_parts(part_records.withColumn("part", F.col("part") - 1))


def _serialise_parts(records: DataFrame) -> DataFrame:
    sorted_records = F.sort_array(
        F.collect_set(F.struct("place", "kind", "problems", "json"))
    )
    problems = F.sort_array(F.array_distinct(F.flatten("lines.problems")))
    return (
        records.groupBy("conv_id", "part")
        .agg(sorted_records.alias("lines"))
        .select(
            "conv_id",
            "part",
            F.size("lines").alias("n_messages"),
            F.size(F.filter("lines.kind", lambda kind: kind == "call")).alias(
                "n_calls"
            ),
            problems.alias("problems"),
            (F.size(problems) == 0).alias("valid"),
            F.concat(
                F.lit('{"messages":['), F.array_join("lines.json", ","), F.lit("]}")
            ).alias("json"),
        )
    )


def _sort_key(depth: Column | int = -1, index: Column | int = -1) -> Column:
    """Build a sort key that orders by message, with each message's text before its calls."""
    fields = {
        "turn": F.col("turn"),
        "tie_break": F.xxhash64("role", "text"),
        "depth": depth,
        "index": index,
    }
    return F.struct(
        *(F.lit(value).alias(name) for name, value in fields.items()),
        F.lit(False).alias("is_result"),
    )


def _get_variant_field(value: Column | str, name: str, sql_type: str) -> Column:
    return F.try_variant_get(value, f"$.{name}", sql_type)


def _first_occurrences(df: DataFrame, output_col: str) -> DataFrame:
    """Return each id's earliest sort key. One narrow row per id is a safe hash join build side even under skew."""
    return (
        df.filter("call_id IS NOT NULL")
        .groupBy(_CALL_KEY)
        .agg(F.min("place").alias(output_col))
        .hint("shuffle_hash")
    )


def _with_problems(df: DataFrame, **conditions: Column) -> DataFrame:
    new_problems = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
    return df.withColumn("problems", F.concat("problems", new_problems))


def _dependencies(call: Column) -> Column:
    return F.coalesce(
        F.array_compact(_get_variant_field(call, "depends_on", "array<string>")),
        F.array(),
    )


def _dependency_depths(calls: Column) -> Column:
    """Compute the topological depth of each call in a message: one more than its deepest dependency.

    A forward and a backward scan resolve chains of any length logged in order or in reverse. The remaining calls are
    resolved iteratively, as in Kahn's algorithm, until no depth changes. Calls blocked by a cycle keep a null depth.
    """
    empty_depths = F.array().cast("array<int>")

    def compute_depth(deps: Column, depth_at: Callable[[Column], Column]) -> Column:
        depths = F.transform(deps, lambda position: depth_at(position.cast("int") - 1))
        return F.aggregate(
            depths,
            F.lit(0),
            lambda acc, depth: F.when(acc > depth, acc).when(acc <= depth, depth + 1),
        )

    def compute_initial_depths(graph: Column) -> Column:
        def scan_forward(acc: Column, deps: Column) -> Column:
            return F.concat(acc, F.array(compute_depth(deps, lambda i: F.get(acc, i))))

        def scan_backward(acc: Column, deps: Column) -> Column:
            return F.concat(
                F.array(
                    compute_depth(
                        deps, lambda i: F.get(acc, i + F.size(acc) - F.size(graph))
                    )
                ),
                acc,
            )

        scans = F.aggregate(graph, empty_depths, scan_forward), F.aggregate(
            F.reverse(graph), empty_depths, scan_backward
        )
        return F.zip_with(
            *scans, lambda forward, backward: F.coalesce(forward, backward)
        )

    def build_state(previous: Column, depths: Column) -> Column:
        return F.struct(
            depths.alias("depths"),
            ((depths != previous) & F.exists(depths, F.isnull)).alias("goes_on"),
        )

    def resolve_depths(graph: Column) -> Column:
        def update_state(state: Column, _: Column) -> Column:
            depths = state["depths"]
            next_depths = F.transform(
                graph, lambda deps: compute_depth(deps, lambda i: F.get(depths, i))
            )
            return F.when(
                state["goes_on"],
                let(next_depths, lambda updated: build_state(depths, updated)),
            ).otherwise(state)

        return F.aggregate(
            graph,
            let(
                compute_initial_depths(graph),
                lambda depths: build_state(empty_depths, depths),
            ),
            update_state,
        )["depths"]

    def build_dependency_graph(ids: Column) -> Column:
        def get_dependency_positions(call: Column) -> Column:
            return F.array_remove(
                F.transform(
                    _dependencies(call), lambda dep_id: F.array_position(ids, dep_id)
                ),
                0,
            )

        return F.transform(calls, get_dependency_positions)

    return let(
        let(
            F.transform(calls, lambda call: _get_variant_field(call, "id", "string")),
            build_dependency_graph,
        ),
        resolve_depths,
    )


def _extract_calls(messages: DataFrame, tools: ToolSchemas) -> DataFrame:
    """Return ``conv_id, call_id, place, depends_on, problems, json`` for each call in each message."""
    raw_calls = F.regexp_extract_all("text", F.lit(_TOOL_CALL_PATTERN), 1)
    calls_with_depth = F.arrays_zip(
        raw_calls.alias("raw"),
        let(F.transform(raw_calls, F.try_parse_json), _dependency_depths).alias(
            "depth"
        ),
    )
    exploded = messages.withColumn("place", _sort_key()).select(
        "conv_id", "place", F.posexplode(calls_with_depth).alias("index", "entry")
    )
    parsed = exploded.select(
        "conv_id",
        "place",
        "index",
        "entry.*",
        F.try_parse_json("entry.raw").alias("call"),
    )

    call_id = _get_variant_field("call", "id", "string")
    name = _get_variant_field("call", "name", "string")
    # Many APIs log the arguments as a JSON-encoded string.
    parsed_arguments = F.coalesce(
        F.try_parse_json(_get_variant_field("call", "arguments", "string")),
        _get_variant_field("call", "arguments", "variant"),
    )
    arguments = F.col("arguments")
    problems = F.when(call_id.isNull(), F.array(F.lit("malformed")))
    for tool, schema in tools.items():
        problems = problems.when(name == tool, schema_violations(arguments, schema))
    depends_on = F.sort_array(F.array_distinct(_dependencies(F.col("call")))).alias(
        "depends_on"
    )
    role = F.lit("tool_call").alias("role")
    well_formed = F.to_json(
        F.struct(arguments, depends_on, call_id.alias("id"), name.alias("name"), role)
    )
    sort_key = (
        F.col("place")
        .withField("depth", F.coalesce("depth", F.lit(2**31 - 1)))
        .withField("index", F.col("index"))
    )
    calls = parsed.withColumn(
        "arguments", F.coalesce(parsed_arguments, F.parse_json(F.lit("{}")))
    ).select(
        "conv_id",
        call_id.alias("call_id"),
        sort_key.alias("place"),
        depends_on,
        problems.otherwise(F.array(F.lit("unknown_tool"))).alias("problems"),
        F.when(call_id.isNull(), F.to_json(F.struct("raw", role)))
        .otherwise(well_formed)
        .alias("json"),
        "depth",
    )
    return _with_problems(calls, cyclic=F.col("depth").isNull()).drop("depth")


def _extract_results(messages: DataFrame) -> DataFrame:
    """Return ``conv_id, call_id, place, problems, json`` for each result, with ``place`` at its original log position."""
    call_id = _get_variant_field("result", "id", "string")
    role = F.lit("tool").alias("role")
    content = _get_variant_field("result", "content", "variant").alias("content")
    well_formed = F.to_json(F.struct(content, call_id.alias("id"), role))
    malformed = F.to_json(F.struct(F.col("text").alias("raw"), role))
    return messages.withColumn("result", F.try_parse_json("text")).select(
        "conv_id",
        call_id.alias("call_id"),
        _sort_key().alias("place"),
        F.array_compact(F.array(F.when(call_id.isNull(), "malformed"))).alias(
            "problems"
        ),
        F.when(call_id.isNull(), malformed).otherwise(well_formed).alias("json"),
    )
