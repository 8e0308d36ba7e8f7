"""Linking tool calls of conversations with their results, as canonical JSON."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, functions as F

#: Types of a parameter, with the names that Spark gives to such JSON values.
JSON_TYPES = {"string": "^STRING", "integer": "^BIGINT", "number": "^(BIGINT|DOUBLE|DECIMAL)", "boolean": "^BOOLEAN", "object": "^OBJECT", "array": "^ARRAY"}
_CALL = ["conv_id", "call_id"]
_SCHEMAS = "map<string,map<string,struct<type:string,required:boolean>>>"


def call_steps(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, step)``: how many calls have to come before each call.

    ``after`` names the call of the same conversation whose result a call
    uses. Chains are followed in jumps that double, so the number of joins
    grows with the logarithm of the longest one. A call that waits for itself
    through others has a null step; an unknown ``after`` counts as none.
    """
    known = calls.select(*_CALL).distinct()
    asked = calls.groupBy(*_CALL).agg(F.min("after").alias("up"))
    parents = known.select("conv_id", F.col("call_id").alias("up"), F.lit(1).alias("step"))
    state = asked.join(parents, ["conv_id", "up"], "left")
    state = state.select(*_CALL, F.when(F.col("step") == 1, F.col("up")).alias("up"), F.coalesce("step", F.lit(0)).alias("step")).checkpoint()
    total, reach = state.count(), 1
    while reach <= total and not state.where("up is not null").isEmpty():
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("step").alias("more"))
        joined = state.join(above, ["conv_id", "up"], "left")
        state = joined.select(*_CALL, F.col("next").alias("up"), (F.col("step") + F.coalesce("more", F.lit(0))).alias("step")).checkpoint()
        reach *= 2
    return state.select(*_CALL, F.when(F.col("up").isNull(), F.col("step")).alias("step"))


def argument_problems(name: Column, arguments: Column, schemas: dict[str, dict[str, dict]]) -> Column:
    """What is wrong with the arguments, a variant, of a tool: sorted messages, none if all is right.

    ``schemas`` maps a tool to its parameters, each with a ``type`` of
    ``JSON_TYPES`` and whether it is ``required``. A JSON null has no type.
    """
    allowed = F.try_element_at(F.from_json(F.lit(json.dumps(schemas)), _SCHEMAS), name)
    given = F.try_variant_get(arguments, "$", "map<string,variant>")
    kinds = F.create_map(*(F.lit(x) for pair in JSON_TYPES.items() for x in pair))

    def judge(entry: Column) -> Column:
        rule = F.try_element_at(allowed, entry["key"])
        fits = F.rlike(F.schema_of_variant(entry["value"]), F.element_at(kinds, rule["type"]))
        return F.when(rule.isNull(), F.concat(F.lit("unknown "), entry["key"])).when(~fits, F.concat(F.lit("wrong type of "), entry["key"]))

    needed = F.map_keys(F.map_filter(allowed, lambda _, rule: rule["required"]))
    missing = F.transform(F.array_except(needed, F.map_keys(given)), lambda key: F.concat(F.lit("missing "), key))
    found = F.concat(F.filter(F.transform(F.map_entries(given), judge), lambda m: m.isNotNull()), missing)
    return F.when(allowed.isNull(), F.array(F.lit("unknown tool"))).when(given.isNull(), F.array(F.lit("not a JSON object"))).otherwise(F.array_sort(found))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict[str, dict]]) -> DataFrame:
    """One row for each call, and for each result without a call.

    ``calls`` has ``conv_id, call_id, turn, name, arguments, after`` and
    ``results`` has ``conv_id, call_id, turn, content``; other columns are not
    used. Returns ``conv_id, call_id, turn, step, status, problems, message``.
    Ordering a conversation by ``step, turn, call_id`` puts every call after
    those it waits for. ``status`` is ``linked``, ``unanswered``,
    ``invalid`` (see ``problems``), ``cyclic`` or ``orphan``, a result
    without a call. ``message`` is one JSON object with sorted keys and no
    spare white space; arguments that are no JSON object appear as null. Of
    calls or results that repeat an id, the earliest counts (then the one that
    sorts first). Rows with a null conversation or id are left out.
    """

    def first(rows: DataFrame, fields: list[str]) -> DataFrame:
        named = rows.where("conv_id is not null and call_id is not null")
        return named.groupBy(*_CALL).agg(F.min(F.struct("turn", *fields)).alias("x")).select(*_CALL, "x.*")

    made = first(calls, ["name", "arguments", "after"]).checkpoint()
    asked = made.join(call_steps(made), _CALL).withColumn("asked", F.lit(True))
    answered = first(results, ["content"]).withColumnRenamed("turn", "answer_turn").withColumn("answered", F.lit(True))
    both = asked.join(answered.hint("shuffle_hash"), _CALL, "full")
    arguments = F.try_parse_json("arguments")
    problems = F.when(F.col("asked"), argument_problems(F.col("name"), arguments, schemas)).otherwise(F.array().cast("array<string>"))
    status = (
        F.when(F.col("asked").isNull(), "orphan")
        .when(F.col("step").isNull(), "cyclic")
        .when(F.size("problems") > 0, "invalid")
        .when(F.col("answered").isNull(), "unanswered")
        .otherwise("linked")
    )
    shown = F.when(F.try_variant_get(arguments, "$", "map<string,variant>").isNotNull(), arguments)
    message = F.struct(F.col("call_id").alias("id"), F.col("name"), shown.alias("arguments"), F.col("content").alias("result"))
    return both.withColumn("problems", problems).select(
        *_CALL, F.coalesce("turn", "answer_turn").alias("turn"), "step", status.alias("status"), "problems", F.to_json(F.to_variant_object(message)).alias("message")
    )
