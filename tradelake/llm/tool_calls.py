"""Formatting the tool calls of chat transcripts as training messages.

Calls and their results arrive as separate events.  They are joined by
identifier, checked against the parameters their tool declares, ordered so that
each call follows the one whose result it uses, and written as canonical JSON:
no spare white space, object fields sorted, so equal calls give equal text.

Everything is DataFrame work.  No step gathers a conversation in one place, so
one conversation may hold any share of all events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.text import staged

# What JSON schema types accept, as patterns for the type names of parsed values.
JSON_TYPES = {
    "string": "STRING|DATE|TIMESTAMP.*",
    "integer": "BIGINT|DECIMAL\\(\\d+,0\\)",
    "number": "BIGINT|DECIMAL.*|DOUBLE|FLOAT",
    "boolean": "BOOLEAN",
    "array": "ARRAY.*",
    "object": "OBJECT.*",
    "null": "VOID",
}


def call_depths(calls: DataFrame) -> DataFrame:
    """``node`` and ``depth`` of calls given as ``node`` and ``parent`` (null: uses no earlier result).

    The depth is the number of calls that must come before.  Each round doubles the distance looked back, so rounds
    grow with the logarithm of the longest chain.  Calls on or behind a circle have a null depth.
    """
    longest, seen = calls.count(), 1
    jumps = staged(calls.select("node", F.col("parent").alias("to"), F.col("parent").isNotNull().cast("long").alias("depth")), "call-links")
    while seen <= longest and not jumps.filter("to is not null").isEmpty():
        ahead = jumps.select(F.col("node").alias("to"), F.col("to").alias("next"), F.col("depth").alias("more"))
        open_ends = jumps.filter("to is not null").join(ahead, "to")
        moved = open_ends.select("node", F.col("next").alias("to"), (F.col("depth") + F.col("more")).alias("depth"))
        jumps, seen = staged(jumps.filter("to is null").union(moved), "call-links"), seen * 2
    return jumps.select("node", F.when(F.col("to").isNull(), F.col("depth")).alias("depth"))


def argument_problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with parsed ``arguments`` under ``parameters`` (name, type, required), as sorted texts.

    ``arguments`` maps names to values; null means that they are no JSON object.
    """
    wanted = F.transform(
        parameters,
        lambda p: F.when(~F.map_contains_key(arguments, p["name"]), F.when(p["required"], F.concat(F.lit("missing "), p["name"]))).when(
            ~F.regexp(F.schema_of_variant(F.element_at(arguments, p["name"])), F.concat(F.lit("^("), _pattern(p["type"]), F.lit(")$"))),
            F.concat(F.lit("wrong type "), p["name"]),
        ),
    )
    known = F.transform(parameters, lambda p: p["name"])
    unknown = F.transform(F.array_except(F.map_keys(arguments), known), lambda n: F.concat(F.lit("unknown "), n))
    return (
        F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
        .when(arguments.isNull(), F.array(F.lit("arguments are no JSON object")))
        .otherwise(F.array_sort(F.array_compact(F.concat(wanted, unknown))))
    )


def _pattern(kind: Column) -> Column:
    chosen = F.lit(".*")  # a parameter without a known type takes any value
    for name, pattern in JSON_TYPES.items():
        chosen = F.when(kind == name, F.lit(pattern)).otherwise(chosen)
    return chosen


def linked_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call, with its result, its place in the conversation and its canonical text.

    ``calls``: ``conv_id``, ``turn``, ``call_id``, ``tool``, ``arguments`` (JSON text), ``uses`` (the call whose result it needs, or null).
    ``results``: ``conv_id``, ``turn``, ``call_id``, ``content``.  ``tools``: ``tool`` and ``parameters``, an array of (name, type,
    required).  Other columns are ignored.

    Returns ``conv_id``, ``turn``, ``call_id``, ``depth``, ``n_results``, ``problems`` and ``message``.  Sorting a conversation by ``depth``, ``turn`` and ``call_id``
    puts every call after the one it uses.  A null ``depth`` marks calls that wait for each other.  Of several results the earliest
    counts.  A call without an identifier has no result; a ``uses`` that names no call is a problem, not a link.  Where calls repeat an identifier,
    others use the earliest.  Results without a call give no row; no calls give none.
    """
    calls = calls.select("conv_id", "turn", "call_id", "tool", "arguments", "uses", F.monotonically_increasing_id().alias("node"))
    calls = staged(calls, "tool-calls")
    answers = results.filter("conv_id is not null and call_id is not null").groupBy("conv_id", "call_id").agg(
        F.min(F.struct("turn", "content")).alias("first"), F.count("*").alias("n_results")
    )
    # One row per identifier on the right side of each join, so repeated identifiers multiply nothing.
    named = calls.filter("call_id is not null").groupBy("conv_id", F.col("call_id").alias("uses")).agg(F.min_by("node", F.struct("turn", "node")).alias("parent"))
    declared = tools.filter("tool is not null").groupBy("tool").agg(F.min("parameters").alias("parameters"))
    links = staged(calls.filter("uses is not null").join(named, ["conv_id", "uses"]).select("node", "parent"), "call-parents")
    used = links.select(F.col("parent").alias("node")).union(links.select("node")).distinct().join(links, "node", "left")
    joined = (
        calls.join(answers, ["conv_id", "call_id"], "left")
        .join(declared, "tool", "left")
        .join(call_depths(used).withColumn("linked", F.lit(True)), "node", "left")
    )
    parsed = F.try_parse_json("arguments")
    is_object = F.schema_of_variant(parsed).startswith("OBJECT")
    named_values = F.when(is_object, F.from_json("arguments", "map<string,variant>"))
    lost = F.when(F.col("uses").isNotNull() & F.col("linked").isNull(), F.array(F.lit("uses an unknown call"))).otherwise(F.array().cast("array<string>"))
    message = F.struct(
        F.when(is_object, parsed).alias("arguments"),
        F.col("call_id").alias("id"),
        F.col("tool").alias("name"),
        F.col("first.content").alias("result"),
    )
    return joined.select(
        "conv_id",
        "turn",
        "call_id",
        F.when(F.col("linked"), F.col("depth")).otherwise(F.lit(0)).alias("depth"),
        F.coalesce("n_results", F.lit(0)).alias("n_results"),
        F.concat(argument_problems(named_values, F.col("parameters")), lost).alias("problems"),
        F.to_json(message).alias("message"),
    )
