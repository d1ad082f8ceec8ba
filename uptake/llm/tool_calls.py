"""Tool calls of conversations, linked with their results, ordered, validated and written as canonical JSON."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .staging import staged

_HALF_PAIR = re.compile("[\ud800-\udfff]")
LOCAL_LINKS = 500_000  # links between calls that one task orders at once
_TYPES = {"string": str, "boolean": bool, "array": list, "object": dict, "null": type(None)}
_CHECKED = frozenset("type enum const minimum maximum exclusiveMinimum exclusiveMaximum minLength maxLength pattern minItems maxItems items properties required additionalProperties anyOf".split())
_REMARKS = frozenset("$schema $id $comment title description default examples deprecated".split())


def canonical(value) -> str:
    """JSON with sorted keys, no spaces and characters as they are; half of a surrogate pair, which is no character, is escaped."""
    return _HALF_PAIR.sub(lambda m: f"\\u{ord(m[0]):04x}", json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


def _no_number(name: str):
    raise ValueError(f"{name} is not JSON")


def read_arguments(text: str | None, schema: Mapping | None) -> tuple[object, list[str]]:
    """The arguments and what is wrong with them; those that aren't a JSON object, or are nested too deeply to check, stay text."""
    try:
        value = json.loads(text, parse_constant=_no_number)
        canonical(value)
        wrong = ["$: unknown tool"] if schema is None else problems(value, schema) if isinstance(value, dict) else ["$: not a JSON object"]
    except (TypeError, ValueError, RecursionError):
        return text, ["$: unknown tool" if schema is None else "$: not a JSON object"]
    if _HALF_PAIR.search(json.dumps(value, ensure_ascii=False)):
        wrong.append("$: holds half a surrogate pair")
    return value, [canonical(p)[1:-1] if _HALF_PAIR.search(p) else p for p in wrong]


def require_supported(schema: Mapping, path: str = "$") -> None:
    """Raise an error for what :func:`problems` can't check, since calls that break it would pass as valid."""
    if not isinstance(schema, Mapping):
        raise ValueError(f"{path}: a schema must be an object")
    if unknown := sorted(schema.keys() - _CHECKED - _REMARKS):
        raise ValueError(f"{path}: unsupported keywords {', '.join(unknown)}")
    if schema.get("type") not in (None, "integer", "number", *_TYPES) or not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError(f"{path}: unsupported type or additionalProperties")
    inner = {f"{path}.{k}": v for k, v in schema.get("properties", {}).items()} | {f"{path}|{i}": v for i, v in enumerate(schema.get("anyOf", ()))}
    for at, part in (inner | ({f"{path}[]": schema["items"]} if "items" in schema else {})).items():
        require_supported(part, at)


def problems(value, schema: Mapping, path: str = "$") -> list[str]:
    """Where ``value`` breaks a JSON schema of the keywords that :func:`require_supported` lets pass."""
    kind = schema.get("type")
    if kind in ("integer", "number"):
        fits = isinstance(value, (int, float) if kind == "number" else int) and not isinstance(value, bool)
    else:
        fits = kind is None or isinstance(value, _TYPES[kind])
    if not fits:
        return [f"{path}: not of type {kind}"]
    out = []
    if "enum" in schema and value not in schema["enum"]:
        out.append(f"{path}: not an allowed value")
    if "const" in schema and canonical(value) != canonical(schema["const"]):
        out.append(f"{path}: not the allowed value")
    if "anyOf" in schema and all(problems(value, s, path) for s in schema["anyOf"]):
        out.append(f"{path}: fits no alternative")
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if (value < schema.get("minimum", value) or value > schema.get("maximum", value)
                or value <= schema.get("exclusiveMinimum", float("-inf")) or value >= schema.get("exclusiveMaximum", float("inf"))):
            out.append(f"{path}: out of bounds")
    if isinstance(value, (str, list)):
        unit = "Length" if isinstance(value, str) else "Items"
        if len(value) < schema.get(f"min{unit}", 0):
            out.append(f"{path}: too short")
        if len(value) > schema.get(f"max{unit}", len(value)):
            out.append(f"{path}: too long")
    if isinstance(value, str) and not re.search(schema.get("pattern", ""), value):
        out.append(f"{path}: not of the pattern")
    if isinstance(value, list) and "items" in schema:
        out += [p for i, v in enumerate(value) for p in problems(v, schema["items"], f"{path}[{i}]")]
    if isinstance(value, dict):
        known = schema.get("properties", {})
        out += [f"{path}.{k}: missing" for k in schema.get("required", ()) if k not in value]
        if schema.get("additionalProperties") is False:
            out += [f"{path}.{k}: unknown" for k in sorted(value.keys() - known.keys())]
        out += [p for k in known if k in value for p in problems(value[k], known[k], f"{path}.{k}")]
    return out


def _levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level): 0 for calls that need no other, else one more than the highest that they need.

    What never settles is part of a circle, or needs one, and gets no row. Needed calls that don't exist are ignored.
    A task orders the calls of a conversation by their links; a conversation with more than ``LOCAL_LINKS`` is spread over
    tasks instead, one level at a time.
    """
    known = calls.select("conv_id", "call_id").distinct()
    waits = calls.select("conv_id", "call_id", F.explode("needs").alias("needed")).distinct()
    waits = staged(waits.join(known.withColumnRenamed("call_id", "needed"), ["conv_id", "needed"]))
    settled = staged(known.join(waits, ["conv_id", "call_id"], "left_anti").withColumn("level", F.lit(0)))
    large = staged(waits.groupBy("conv_id").count().where(F.col("count") > LOCAL_LINKS).select("conv_id"))
    schema = T.StructType([*known.schema.fields, T.StructField("level", T.IntegerType())])
    out = settled.union(waits.join(large, "conv_id", "left_anti").groupBy("conv_id").applyInPandas(_settle, schema))
    if large.isEmpty():
        return out
    waits, level = staged(waits.join(large, "conv_id", "left_semi")), 0
    while not waits.isEmpty() and not settled.isEmpty():
        level += 1
        left = staged(waits.join(settled.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"], "left_anti"))
        settled = staged(waits.select("conv_id", "call_id").distinct().join(left, ["conv_id", "call_id"], "left_anti").withColumn("level", F.lit(level)))
        out, waits = out.union(settled), left
    return out


def _settle(links: pd.DataFrame) -> pd.DataFrame:
    """Levels of the calls of one conversation that need others, from its links (call_id, needed)."""
    open_, needed_by, level = Counter(links["call_id"]), defaultdict(list), {}
    for call, needed in zip(links["call_id"], links["needed"]):
        needed_by[needed].append(call)
    ready = deque((call, 0) for call in needed_by if call not in open_)
    while ready:
        done, at = ready.popleft()
        for call in needed_by.get(done, ()):
            open_[call] -= 1
            if not open_[call]:  # calls are done in order of level, so the last one needed is the highest
                level[call] = at + 1
                ready.append((call, at + 1))
    return pd.DataFrame({"conv_id": links["conv_id"].iloc[0], "call_id": pd.Series(list(level), dtype=object), "level": np.array(list(level.values()), dtype="int32")})


def linked_tool_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """Link calls with results by identifier and write each as canonical JSON.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments`` (JSON text) and ``needs`` (call ids whose results
    the arguments use); ``results`` has ``conv_id``, ``turn``, ``call_id`` and ``content``. Returns a row per call, and one per
    result that answers none:
    ``conv_id``, ``level`` and ``turn`` (sorting by both puts every call behind those that it needs; NULL level: needs
    itself in a circle), ``call_id``, ``status`` (``answered``, ``unanswered``), ``valid``, ``problems`` and ``json``.

    The first result by turn counts if several share an identifier. The others have the status ``further_result``, and
    results without a call ``unmatched_result``; their ``level`` and ``valid`` are NULL. A NULL identifier links with nothing.
    Schemas with keywords that can't be checked raise an error. Calls of unknown tools, or whose arguments aren't a JSON object, are invalid and keep
    their arguments as text. Repeated calls keep a row each. Rows are linked by conversation and call, so a very long
    conversation is spread over tasks.
    """
    for tool in schemas.values():
        require_supported(tool)
    key = ["conv_id", "call_id"]
    results = staged(results.select("conv_id", "turn", "call_id", "content", F.monotonically_increasing_id().alias("n")))
    answer = results.where("call_id IS NOT NULL").groupBy(key).agg(F.min(F.struct("turn", "content", "n")).alias("answer"))
    called = calls.select(*key, F.lit(True).alias("called")).distinct()
    others = (results.join(answer.select(*key, F.col("answer.n").alias("first")), key, "left").join(called, key, "left")
              .where("called IS NULL OR n <> first"))
    rows = (calls.select("conv_id", "turn", "call_id", "name", "arguments")
            .join(answer, ["conv_id", "call_id"], "left")
            .join(_levels(calls.select("conv_id", "call_id", "needs")), ["conv_id", "call_id"], "left"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for r in b.to_pylist():
                if r["status"].endswith("_result"):
                    out.append({**r, "valid": None, "problems": [], "json": canonical({"id": r["call_id"], "result": r["content"]})})
                    continue
                arguments, wrong = read_arguments(r["arguments"], schemas.get(r["name"]))
                line = {"id": r["call_id"], "name": r["name"], "arguments": arguments}
                if r["status"] == "answered":
                    line["result"] = r["content"]
                out.append({**{k: r[k] for k in ("conv_id", "level", "turn", "call_id", "status")},
                            "valid": not wrong, "problems": wrong, "json": canonical(line)})
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("conv_id", pa.int64()), ("level", pa.int32()), ("turn", pa.int64()), ("call_id", pa.string()), ("status", pa.string()),
                        ("valid", pa.bool_()), ("problems", pa.list_(pa.string())), ("json", pa.string())])
    flat = rows.select(F.col("conv_id").cast("long"), "level", F.col("turn").cast("long"), "call_id", "name", "arguments",
                       F.when(F.col("answer").isNotNull(), "answered").otherwise("unanswered").alias("status"), F.col("answer.content").alias("content"))
    nothing = F.lit(None).cast("string")
    flat = flat.union(others.select(F.col("conv_id").cast("long"), F.lit(None).cast("int"), F.col("turn").cast("long"), "call_id", nothing, nothing,
                                    F.when(F.col("called"), "further_result").otherwise("unmatched_result"), "content"))
    return flat.mapInArrow(write, "conv_id long, level int, turn long, call_id string, status string, valid boolean, problems array<string>, json string")
