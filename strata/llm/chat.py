"""Format conversations with tool calls: link, order, validate and serialise.

A conversation is a set of messages. One that names a ``tool`` is a call, one
with the role ``tool`` is a result, and ``call_id`` says which belong together.
Calls and results meet in a hash join on that identifier. Each result is then
placed right behind its call, wherever it was logged, which is a topological
order of the conversation. Arguments are checked against the tool's parameters,
and every message becomes one line of canonical JSON: sorted keys, no spaces.

Messages stay rows. A conversation of any length is never gathered in one task;
sorting by ``conv_id`` and ``place`` when writing gives the finished lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns read from messages, with the type each is brought to.
COLUMNS = {
    "conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string",
    "call_id": "string", "tool": "string", "arguments": "string",
}
#: JSON types of parameters and the data types that Spark finds in parsed values.
TYPE_PATTERNS = "map('string', 'STRING', 'integer', 'BIGINT|DECIMAL[(][0-9]+,0[)]', 'number', 'BIGINT|DOUBLE|DECIMAL.*', 'boolean', 'BOOLEAN', 'object', 'OBJECT.*', 'array', 'ARRAY.*')"

PROBLEMS = {
    "call without id": "is_call AND call_id IS NULL",
    "result without call": "is_result AND call_turn IS NULL",
    "call without result": "is_call AND result_turn IS NULL",
    "repeated call id": "is_call AND calls > 1",
    "repeated result": "is_result AND results > 1",
    "unknown tool": "is_call AND parameters IS NULL",
    "arguments are not an object": "is_call AND fields IS NULL",
    "missing argument": "is_call AND exists(parameters, p -> p.required AND NOT map_contains_key(fields, p.name))",
    "unknown argument": "is_call AND exists(map_keys(fields), k -> NOT exists(parameters, p -> p.name = k))",
    "argument of wrong type": "is_call AND exists(parameters, p -> map_contains_key(fields, p.name) AND NOT"
    f" schema_of_variant(fields[p.name]) RLIKE concat('^(', {TYPE_PATTERNS}[p.type], ')$'))",
}


def format_messages(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per message: ``conv_id``, ``place``, ``message`` (canonical JSON) and ``problems``.

    ``messages`` has the columns of ``COLUMNS``; others are ignored. ``tools``
    has a unique ``name`` and ``parameters``, an array of structs with ``name``,
    ``type`` (a JSON type) and ``required``. ``problems`` lists the keys of
    ``PROBLEMS`` that apply and is empty for sound messages.

    Null fields are left out of the JSON. Null and empty texts, roles and
    arguments are allowed; arguments that do not parse are kept as a string. Of
    several calls with one id the earliest turn places the results. Repeated
    rows stay repeated, and an empty table gives an empty result.
    """
    told = messages.select(*(F.col(name).cast(kind) for name, kind in COLUMNS.items())).selectExpr(
        "*", "tool IS NOT NULL AND role IS DISTINCT FROM 'tool' AS is_call", "role <=> 'tool' AS is_result"
    )
    tied = told.where("call_id IS NOT NULL AND conv_id IS NOT NULL AND (is_call OR is_result)")
    loose = told.where("call_id IS NULL OR conv_id IS NULL OR NOT (is_call OR is_result)")
    links = tied.groupBy("conv_id", "call_id").agg(
        F.min(F.when(F.col("is_call"), F.col("turn"))).alias("call_turn"),
        F.min(F.when(F.col("is_result"), F.coalesce("turn", F.lit(0)))).alias("result_turn"),
        F.count_if("is_call").alias("calls"),
        F.count_if("is_result").alias("results"),
    )
    linked = tied.join(links, ["conv_id", "call_id"]).unionByName(loose, allowMissingColumns=True)
    known = tools.select(F.col("name").alias("tool"), "parameters")
    checked = (
        linked.join(known, "tool", "left")
        .withColumn("parsed", F.try_parse_json("arguments"))
        .withColumn("fields", F.expr("try_variant_get(parsed, '$', 'map<string, variant>')"))
    )
    found = [F.when(F.expr(condition), F.lit(problem)) for problem, condition in PROBLEMS.items()]
    return checked.select(
        "conv_id",
        F.expr("struct(if(is_result, coalesce(call_turn, turn), turn) AS turn, is_result AS result, turn AS logged)").alias("place"),
        F.expr(
            "to_json(struct(coalesce(parsed, CAST(arguments AS VARIANT)) AS arguments, call_id, text AS content, role, tool))"
        ).alias("message"),
        F.array_compact(F.array(*found)).alias("problems"),
    )
