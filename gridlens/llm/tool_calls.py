"""Link tool calls with their results and write them as canonical JSON.

A call names its conversation, its id, the tool, its arguments as JSON and the
ids of calls it builds on; a result names the conversation and the call. Calls
are joined with results by these ids, put into generations so that each follows
the calls it builds on, checked against the tools' parameter schemas, and
written with sorted keys and no spaces.

Defined cases: of repeated calls or results the first (by turn) counts; a call without a result
has status ``unanswered``, a result without a call ``orphan``; calls that build
on each other in a circle, or on a call that doesn't exist, have no generation
and status ``unordered``; arguments that aren't a JSON object, or don't fit the
schema, are listed in ``problems``; a null id joins nothing, so each such call is
``unanswered``, without a generation, and each such result an ``orphan``. Empty
tables give an empty result. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm import tables

KEY = ["conv_id", "call_id"]
# Types of JSON values as Spark names them, by the names schemas use.
JSON_TYPES = {"string": ["STRING"], "integer": ["BIGINT"], "number": ["BIGINT", "DECIMAL", "DOUBLE"], "boolean": ["BOOLEAN"],
              "array": ["ARRAY"], "object": ["OBJECT"]}


def chain_ends(chained: DataFrame, scratch: tables.Scratch) -> DataFrame:
    """Where the chains of calls that each build on one other call end.

    ``chained`` has (conv_id, call_id, needed). Returns (conv_id, call_id, end,
    steps) with the first call along the chain that isn't in ``chained``. Every
    round doubles the steps taken, so a chain of a thousand calls takes ten.
    Calls in a circle reach no end and are left out.
    """
    jumps = scratch.keep(chained.select(*KEY, F.col("needed").alias("end"), F.lit(1).cast("long").alias("steps"), F.lit(True).alias("moved")))
    for _ in range(jumps.count().bit_length() + 1):
        further = jumps.select("conv_id", F.col("call_id").alias("end"), F.col("end").alias("next"), F.col("steps").alias("more"))
        longer = scratch.keep(jumps.join(further, ["conv_id", "end"], "left").select(
            *KEY, F.coalesce("next", "end").alias("end"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.col("next").isNotNull().alias("moved")))
        scratch.discard(jumps)
        jumps = longer
        if jumps.where("moved").isEmpty():
            break
    return jumps.where("not moved").drop("moved")


def generations(calls: DataFrame, scratch: tables.Scratch) -> DataFrame:
    """(conv_id, call_id, generation): 0 for calls that build on none, else one more than the latest they build on.

    Chains are shortened to their ends first; what remains, calls that build on
    several, is settled round by round. A round reads one table and writes the
    next, so plans stay short however many rounds there are.
    """
    needs = scratch.keep(calls.select(*KEY, F.explode("after").alias("needed")).distinct())
    counted = needs.groupBy(*KEY).agg(F.count("*").alias("needs"), F.first("needed").alias("needed"))
    ends = chain_ends(counted.where("needs = 1").drop("needs"), scratch)
    several = needs.join(counted.where("needs > 1").select(*KEY, "needs"), KEY)
    # What a call with several needs waits for: another such call or a first one, some steps back.
    waits = scratch.keep(several.join(ends.select("conv_id", F.col("call_id").alias("needed"), "end", "steps"), ["conv_id", "needed"], "left").select(
        *KEY, "needs", F.coalesce("end", "needed").alias("end"), F.coalesce("steps", F.lit(0)).alias("steps")))
    known = scratch.keep(calls.select(*KEY).join(needs.select(*KEY).distinct(), KEY, "left_anti").withColumn(
        "generation", F.lit(0).cast("long")))
    while not waits.isEmpty():
        met = known.select("conv_id", F.col("call_id").alias("end"), "generation")
        settled = scratch.keep(waits.join(met, ["conv_id", "end"]).groupBy(*KEY).agg(
            F.count("*").alias("met"), F.first("needs").alias("needs"), (F.max(F.col("generation") + F.col("steps")) + 1).alias("generation")).where(
            "met = needs").select(*KEY, "generation"))
        if settled.isEmpty():
            break
        left = scratch.keep(waits.join(settled, KEY, "left_anti"))
        everything = scratch.keep(known.unionByName(settled))
        for table in (waits, settled, known):
            scratch.discard(table)
        waits, known = left, everything
    follow = ends.join(known.withColumnRenamed("call_id", "end"), ["conv_id", "end"]).select(
        *KEY, (F.col("generation") + F.col("steps")).alias("generation"))
    return known.unionByName(follow).select(*KEY, F.col("generation").cast("int").alias("generation"))


def argument_problems(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """``calls`` with the ``problems`` of their arguments; ``schemas`` has (tool, parameter, type, required)."""
    declared = schemas.groupBy("tool").agg(F.collect_list(F.struct("parameter", "type", "required")).alias("parameters"))
    types = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
    kind = lambda name: F.regexp_replace(F.schema_of_variant(F.try_element_at("given", name)), r"[(<].*$", "")
    parsed = calls.withColumn("v", F.try_parse_json("arguments")).withColumn("given", F.expr("try_cast(v as map<string, variant>)"))
    given = F.map_keys("given")
    found = parsed.join(declared, "tool", "left").select(*calls.columns, F.when(F.col("given").isNull(), F.array(F.lit("not an object"))).when(
        F.col("parameters").isNull(), F.array(F.lit("unknown tool"))).otherwise(F.concat(
            F.transform(F.filter("parameters", lambda p: p["required"] & ~F.array_contains(given, p["parameter"])),
                        lambda p: F.concat(F.lit("missing "), p["parameter"])),
            F.transform(F.filter("parameters", lambda p: F.array_contains(given, p["parameter"]) & ~F.coalesce(
                F.array_contains(F.try_element_at(types, p["type"]), kind(p["parameter"])), F.lit(False))),
                lambda p: F.concat(F.lit("type of "), p["parameter"])),
            F.transform(F.array_except(given, F.transform("parameters", lambda p: p["parameter"])),
                        lambda name: F.concat(F.lit("unknown "), name)))).alias("problems"))
    return found.withColumn("problems", F.array_sort("problems"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call or orphaned result, ordered by (conv_id, generation, turn, call_id) when written out.

    ``calls``: conv_id, call_id, turn, tool, arguments, after (array of call ids).
    ``results``: conv_id, call_id, turn, content.
    """
    scratch = tables.Scratch(calls.sparkSession, "tool-calls")
    unnamed = "conv_id is null or call_id is null"
    first = lambda rows, names: rows.where(f"not ({unnamed})").groupBy(*KEY).agg(
        F.min(F.struct("turn", *names)).alias("r")).select(*KEY, "r.*")
    unlinked = argument_problems(calls.where(unnamed).select(*KEY, "turn", "tool", "arguments"), schemas).withColumn(
        "status", F.lit("unanswered")).unionByName(results.where(unnamed).select(
            *KEY, F.col("turn").alias("result_turn"), "content", F.lit("orphan").alias("status")), allowMissingColumns=True)
    calls = scratch.keep(first(calls, ["tool", "arguments", "after"]))
    answers = first(results, ["content"]).withColumnRenamed("turn", "result_turn")
    linked = calls.join(answers, KEY, "full_outer").join(generations(calls, scratch), KEY, "left").join(
        argument_problems(calls, schemas).select(*KEY, "problems"), KEY, "left")
    status = F.when(F.col("turn").isNull() & F.col("tool").isNull(), "orphan").when(F.col("generation").isNull(), "unordered").when(
        F.col("result_turn").isNull(), "unanswered").when(F.size("problems") > 0, "invalid").otherwise("ok")
    # A variant keeps the keys of every object sorted, so its text is canonical.
    arguments = F.coalesce(F.try_parse_json("arguments"), F.parse_json(F.lit("null")))
    record = F.to_json(F.struct(
        F.to_json(arguments).alias("arguments"), "call_id", "content", "tool"))
    return linked.withColumn("status", status).drop("after").unionByName(unlinked, allowMissingColumns=True).select(
        *KEY, "generation", "turn", "result_turn", "tool", "status", F.coalesce("problems", F.array().cast("array<string>")).alias("problems"),
        F.when(F.col("status") != "orphan", record).alias("json"))
