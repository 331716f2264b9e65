"""Format conversations with tool calls as canonical JSON, using only built-in Spark functions.

A message has ``conv_id``, an integer ``turn``, ``role`` and ``text``. It may also have ``tool_calls`` of type
``TOOL_CALLS``, where ``arguments`` is a JSON string and ``depends_on`` lists the ids of prerequisite calls. A
message with the role ``tool`` is the result of the call referenced by its ``tool_call_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    floor,
    inline,
    lit,
    md5,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from hoopstats.llm.frames import let
from hoopstats.llm.json_schema import parse_json_strict, schema_violations
from hoopstats.operators.joins import lookup_join, union_all
from hoopstats.runtime import checkpointed

TOOL_CALLS = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
_CALL_KEY = ["conv_id", "id"]
_IS_RESULT = "role <=> 'tool'"


def format_conversations(
    messages: DataFrame,
    tools: DataFrame,
    turns_per_part: int = 4096,
    max_part_size: int = 65_536,
) -> DataFrame:
    """Link tool results to their calls, sort and validate them, and serialise each conversation.

    Calls and results are hash-joined on conversation id and call id. The output is in topological order: messages
    are sorted by turn, calls within a message follow their dependencies, and results directly follow the calling
    message in call order, regardless of where they were logged. Arguments are validated against the JSON Schema in
    the ``parameters`` column of ``tools``, looked up by ``name``.

    The JSON is ``{"messages":[...]}`` with sorted keys, no optional whitespace and no null fields. Arguments are
    embedded in the same canonical form, or as a string if they are not valid JSON.

    Invalid messages are never dropped. ``errors`` reports each problem as ``<call id>: <reason>``: ``missing id``,
    ``repeated id`` (results link to the first call with that id), ``unknown tool``, any ``schema_violations``,
    ``unknown dependency``, ``circular dependency`` (these calls sort last in their message), ``missing result``,
    ``repeated result``, or ``result without call`` (the result stays at its own turn).

    Duplicate rows are deduplicated. Messages in the same turn are sorted by their JSON, and those with a null turn
    come first, in part 0. Null text is treated as empty, long text is not truncated, and rows with a null ``conv_id``
    form one conversation. Both tool columns are optional, extra columns are ignored regardless of name, and empty
    input produces empty output.

    To bound the data collected by one task, a new ``part`` starts every ``turns_per_part`` turn numbers; results stay
    in the same part as their call. If so many rows share turns that a part still exceeds ``max_part_size`` messages
    and calls, it is split into multiple rows by ``piece``, each flagged with the error ``crowded turns``.

    Returns:
        ``conv_id, part, piece, n_messages, n_calls, errors, valid, json``.
    """
    messages = _with_ordered_calls(_normalize_messages(messages))
    # Linking and validation only need a hash of the text, so the full text is shuffled only to assemble the output.
    metadata = checkpointed(messages.withColumn("text", unhex(md5("text"))).distinct())
    calls = metadata.select(
        "conv_id", "turn", "n_ordered", posexplode("calls").alias("step", "call")
    )
    calls = calls.select(
        "conv_id", "turn", "step", "call.*", expr("step >= n_ordered AS circular")
    )
    first_calls = calls.filter("id IS NOT NULL").groupBy(*_CALL_KEY)
    first_calls = first_calls.agg(
        expr("min(struct(turn, step, name)) AS call"), expr("count(*) AS uses")
    )
    first_calls = checkpointed(first_calls)
    errors = [
        _validate_calls(calls, tools),
        _validate_result_links(first_calls, metadata.filter(_IS_RESULT)),
        _validate_dependencies(calls, first_calls),
    ]

    part = coalesce(floor(col("anchor") / turns_per_part), lit(0))
    sizes = _with_anchor_turn(metadata, first_calls).groupBy(
        "conv_id", part.alias("part")
    )
    sizes = sizes.agg(ceil(F.sum(1 + size("calls")) / max_part_size).alias("n_pieces"))
    contents = union_all(
        [_serialize_messages(_with_anchor_turn(messages, first_calls)), *errors]
    ).withColumn("part", part)
    return _assemble_parts(
        lookup_join(
            contents, checkpointed(sizes.filter("n_pieces > 1")), ["conv_id", "part"]
        )
    )


def _with_anchor_turn(messages: DataFrame, first_calls: DataFrame) -> DataFrame:
    """Join each result to its ``call`` and add ``anchor``: the call's turn if matched, else the message's own."""
    results = lookup_join(
        messages.filter(_IS_RESULT), first_calls.hint("shuffle_hash"), _CALL_KEY
    )
    linked = union_all([messages.filter(f"NOT {_IS_RESULT}"), results])
    return linked.withColumn("anchor", expr("if(call IS NULL, turn, call.turn)"))


def _serialize_messages(messages: DataFrame) -> DataFrame:
    """Serialise each message to JSON in an ``entry`` struct that sorts by anchor turn, then by step."""
    json_fields = struct(
        col("text").alias("content"),
        col("call.name"),
        col("role"),
        col("id").alias("tool_call_id"),
        _canonical_calls(col("calls")).alias("tool_calls"),
    )
    step = expr(f"if({_IS_RESULT}, coalesce(call.step, {2**31 - 1}), -1) AS step")
    message_json = to_json(json_fields, {"ignoreNullFields": "true"}).alias("json")
    return messages.select(
        "conv_id",
        "anchor",
        struct(
            "anchor", step, "turn", message_json, size("calls").alias("n_calls")
        ).alias("entry"),
        when(
            expr(f"{_IS_RESULT} AND call IS NULL"),
            _format_error(lit("result without call")),
        ).alias("error"),
    )


def _assemble_parts(contents: DataFrame) -> DataFrame:
    """Aggregate entries and errors by part, hash-partitioning oversized parts into ``n_pieces`` pieces."""
    piece = zeroifnull(pmod(xxhash64("entry", "error"), "n_pieces")).alias("piece")
    size_errors = array_compact(array(when(F.max("n_pieces") > 1, "crowded turns")))
    aggregated = contents.groupBy("conv_id", "part", piece).agg(
        sort_array(collect_set("entry")).alias("entries"),
        concat(size_errors, sort_array(collect_set("error"))).alias("errors"),
    )
    return aggregated.select(
        "conv_id",
        "part",
        "piece",
        size("entries").cast("long").alias("n_messages"),
        expr(
            "aggregate(entries.n_calls, 0L, (total, n_calls) -> total + n_calls) AS n_calls"
        ),
        "errors",
        (size("errors") == 0).alias("valid"),
        concat(lit('{"messages":['), array_join("entries.json", ","), lit("]}")).alias(
            "json"
        ),
    )


def _normalize_messages(messages: DataFrame) -> DataFrame:
    """Normalise messages to have a non-null ``calls`` array and, for tool results, the ``id`` of their call."""
    column_names = {name.lower() for name in messages.columns}

    def column_or_null(name: str, data_type: str) -> Column:
        return col(name) if name in column_names else lit(None).cast(data_type)

    def normalize_call(call: Column) -> Column:
        dependencies = sort_array(
            array_distinct(array_compact(coalesce(call["depends_on"], array())))
        )
        return struct(call["id"], call["name"], call["arguments"], dependencies)

    is_result = expr(_IS_RESULT)
    calls = when(
        ~is_result, transform(column_or_null("tool_calls", TOOL_CALLS), normalize_call)
    )
    return messages.select(
        "conv_id",
        col("turn").cast("long"),
        "role",
        coalesce("text", lit("")).alias("text"),
        coalesce(calls, array()).cast(TOOL_CALLS).alias("calls"),
        when(is_result, column_or_null("tool_call_id", "string").cast("string")).alias(
            "id"
        ),
    )


def _with_ordered_calls(messages: DataFrame) -> DataFrame:
    """Sort each message's calls with Kahn's algorithm. Calls after the first ``n_ordered`` are blocked by a cycle."""

    def make_state(ordered: Column, waiting: Column) -> Column:
        return struct(ordered.alias("ordered"), waiting.alias("waiting"))

    def append_ready_calls(state: Column, _: Column) -> Column:
        def partition_calls(waiting_ids: Column) -> Column:
            def is_blocked(call: Column) -> Column:
                return arrays_overlap(call["depends_on"], waiting_ids)

            ready = F.filter(state["waiting"], lambda call: ~is_blocked(call))
            return make_state(
                concat(state["ordered"], ready), F.filter(state["waiting"], is_blocked)
            )

        return let(array_compact(state["waiting"]["id"]), partition_calls)

    final_state = aggregate(
        "calls", make_state(array().cast(TOOL_CALLS), col("calls")), append_ready_calls
    )
    with_state = messages.select("*", inline(array(final_state)))
    output_columns = {
        "calls": concat("ordered", "waiting"),
        "n_ordered": size("ordered"),
    }
    return with_state.withColumns(output_columns).drop("ordered", "waiting")


def _validate_calls(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Return per-call validation errors. If a tool has multiple schemas, the lexicographically greatest is used."""
    raw_schemas = (
        tools.filter("name IS NOT NULL")
        .groupBy("name")
        .agg(expr("coalesce(max(parameters), '{}') AS text"))
    )
    schemas = raw_schemas.select(
        "name",
        lit(True).alias("is_known"),
        parse_json_strict(col("text")).alias("schema"),
    )
    call_errors = array(
        when(col("id").isNull(), "missing id"),
        when(col("circular"), "circular dependency"),
    )
    schema_errors = schema_violations(col("arguments"), col("schema"))
    errors = concat(
        call_errors,
        when(col("is_known"), schema_errors).otherwise(lit(["unknown tool"])),
    )
    # Checkpoint the schemas so that Spark knows their size and can decide whether to broadcast them.
    return _error_rows(
        lookup_join(calls, checkpointed(schemas), ["name"]), col("turn"), errors
    )


def _validate_result_links(first_calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return errors for call ids that do not have exactly one call and one result."""
    result_counts = (
        results.groupBy(*_CALL_KEY)
        .agg(count("*").alias("answers"))
        .hint("shuffle_hash")
    )
    errors = array(
        when(col("uses") > 1, "repeated id"),
        when(col("answers").isNull(), "missing result").when(
            col("answers") > 1, "repeated result"
        ),
    )
    return _error_rows(
        lookup_join(first_calls, result_counts, _CALL_KEY), col("call.turn"), errors
    )


def _validate_dependencies(calls: DataFrame, first_calls: DataFrame) -> DataFrame:
    """Return errors for dependencies on unknown calls, or on calls in later turns (a cycle, given turn order)."""
    dependencies = calls.select(
        "conv_id", "turn", "id", explode("depends_on").alias("needed")
    )
    targets = first_calls.select("conv_id", col("id").alias("needed"), "call").hint(
        "shuffle_hash"
    )
    error = when(col("call").isNull(), "unknown dependency").when(
        expr("call.turn > turn"), "circular dependency"
    )
    return _error_rows(
        lookup_join(dependencies, targets, ["conv_id", "needed"]),
        col("turn"),
        array(error),
    )


def _error_rows(df: DataFrame, anchor: Column, errors: Column) -> DataFrame:
    """Explode ``errors`` into one row per non-null error."""
    exploded = df.select(
        "conv_id", anchor.alias("anchor"), "id", explode(errors).alias("fault")
    )
    return exploded.filter("fault IS NOT NULL").select(
        "conv_id", "anchor", _format_error(col("fault")).alias("error")
    )


def _format_error(reason: Column) -> Column:
    return concat(coalesce("id", lit("?")), lit(": "), reason)


def _canonical_calls(calls: Column) -> Column:
    """Return the calls with sorted keys, or null if there are none. Variant values already have sorted keys."""

    def canonicalize(call: Column) -> Column:
        arguments = coalesce(
            parse_json_strict(call["arguments"]), call["arguments"].cast("variant")
        )
        dependencies = when(size(call["depends_on"]) > 0, call["depends_on"])
        fields = {
            "arguments": arguments,
            "depends_on": dependencies,
            "id": call["id"],
            "name": call["name"],
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    return when(size(calls) > 0, transform(calls, canonicalize))
