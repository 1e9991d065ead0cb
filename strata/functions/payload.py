"""JSON payloads checked against registered record schemas.

Producers publish JSON objects whose shape is fixed by the latest registered
version of the subject ``<topic>-value``. The registry is a table
``(subject, version, schema_json, ...)``; ``schema_json`` is a record schema
with ``fields`` of ``name``, ``type`` and optional ``default``. A type is a
primitive name, a union list (``["null", T]`` makes a field optional), an enum,
or a primitive carrying a ``logicalType`` (``date``, ``timestamp-micros``).

Resolution is a Spark aggregation (``latest_schemas``). The resolved schemas are
metadata - one row per subject - so those of the topics a job reads are fetched
once and compiled into column expressions. Validation and
encoding then run as plain JVM expressions over ``VARIANT`` values: one pass,
no shuffle, no Python in the per-row path.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Integer variant types a JSON integer literal parses to.
INTEGER_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# ISO-8601 date-time in UTC: 'Z' or a zero offset.
UTC_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-]00:?00)$"
)


@dataclass(frozen=True)
class FieldSpec:
    """One field of a record schema, reduced to what validation needs."""

    name: str
    kind: str  # string, enum, int, long, float, double, boolean, date, timestamp, bytes, record, array, map
    optional: bool
    symbols: tuple[str, ...] = ()
    has_default: bool = False
    default: object = None
    type_repr: str = ""


@dataclass(frozen=True)
class RecordSchema:
    subject: str
    version: int
    fields: tuple[FieldSpec, ...] = field(default_factory=tuple)

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]


def _branch_kind(t) -> tuple[str, tuple[str, ...], str]:
    """Kind, enum symbols and a canonical type text of one non-union type."""
    if isinstance(t, str):
        return t, (), t
    if isinstance(t, dict):
        logical = t.get("logicalType")
        base = t.get("type")
        if logical == "date":
            return "date", (), "date"
        if logical in ("timestamp-micros", "timestamp-millis"):
            return "timestamp", (), logical
        if logical == "decimal":
            return "double", (), "decimal"
        if base == "enum":
            symbols = tuple(t.get("symbols", []))
            return "enum", symbols, "enum"
        if base in ("record", "array", "map"):
            return base, (), base
        if isinstance(base, (str, dict, list)):
            return _branch_kind(base)
    return "unknown", (), json.dumps(t, sort_keys=True)


def parse_field(spec: dict) -> FieldSpec:
    t = spec.get("type")
    optional = False
    if isinstance(t, list):
        branches = [b for b in t if b != "null"]
        optional = len(branches) < len(t)
        t = branches[0] if len(branches) == 1 else {"type": "union", "branches": branches}
    kind, symbols, type_repr = _branch_kind(t)
    return FieldSpec(
        name=spec["name"],
        kind=kind,
        optional=optional,
        symbols=symbols,
        has_default="default" in spec,
        default=spec.get("default"),
        type_repr=type_repr,
    )


def parse_record_schema(subject: str, version: int, schema_json: str) -> RecordSchema:
    doc = json.loads(schema_json)
    return RecordSchema(
        subject=subject,
        version=int(version),
        fields=tuple(parse_field(f) for f in doc.get("fields", [])),
    )


def latest_schemas(registry: DataFrame) -> DataFrame:
    """Latest registered version of every subject: ``subject, version, schema_json``.

    A partial (map-side) aggregation; repeated registry rows are copies, so
    ``max_by`` on the version is exact.
    """
    latest = registry.groupBy("subject").agg(
        F.max_by(F.struct("version", "schema_json"), F.col("version")).alias("s")
    )
    return latest.select("subject", F.col("s.version").alias("version"), F.col("s.schema_json").alias("schema_json"))


def fetch_schemas(schemas: DataFrame) -> dict[str, RecordSchema]:
    """Pull resolved schemas to the driver: one row for each subject that the job's topics have."""
    rows = schemas.select("subject", "version", "schema_json").collect()
    return {r["subject"]: parse_record_schema(r["subject"], r["version"], r["schema_json"]) for r in rows}


def subject_of(topic: Column) -> Column:
    """Value subject of a topic: ``<topic>-value``, topic taken exactly."""
    return F.concat(topic, F.lit("-value"))


def parse_json(value: Column) -> Column:
    """Parse JSON text to VARIANT; null unless the whole text is exactly one JSON value.

    The parser alone stops after the first value. Here the text is read as an
    array's first element, with its length behind it: anything that follows
    the value breaks the array or moves the length.
    """
    length = F.char_length(value)
    text = F.concat(F.lit("["), value, F.lit(","), length.cast("string"), F.lit("]"))
    elements = F.try_variant_get(F.try_parse_json(text), "$", "array<variant>")

    def alone(e: Column) -> Column:
        return (F.size(e) == 2) & (F.try_variant_get(F.get(e, F.lit(1)), "$", "int") == length)

    return F.get(F.filter(F.array(elements), alone), F.lit(0))[0]


def parse_payload(value: Column) -> Column:
    """``parse_json`` of a message value; a null value counts as ``{}``."""
    return parse_json(F.coalesce(value, F.lit("{}")))


def field_value(payload: Column, name: str) -> Column:
    """Variant of one top-level field (SQL null when absent)."""
    path = "$[" + json.dumps(name) + "]"
    return F.variant_get(payload, path, "variant")


@dataclass(frozen=True)
class FieldFacts:
    """Per-row facts about one payload field, each computed once as its own column."""

    value: Column  # VARIANT of the field, SQL null when absent
    vtype: Column  # schema_of_variant of it: 'VOID' for JSON null
    text: Column  # its text when it is a JSON string


def _type_ok(fs: FieldSpec, f: FieldFacts) -> Column:
    t, text = f.vtype, f.text
    if fs.kind == "string":
        return t == F.lit("STRING")
    if fs.kind == "enum":
        return (t == F.lit("STRING")) & text.isin(list(fs.symbols))
    if fs.kind in ("int", "long"):
        ok = t.isin(list(INTEGER_VARIANT_TYPES))
        if fs.kind == "int":
            ok = ok & F.try_variant_get(f.value, "$", "bigint").between(-(2**31), 2**31 - 1)
        return ok
    if fs.kind in ("double", "float"):
        return t.isin(list(INTEGER_VARIANT_TYPES)) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")
    if fs.kind == "boolean":
        return t == F.lit("BOOLEAN")
    if fs.kind == "date":
        return (t == F.lit("STRING")) & text.rlike(DATE_PATTERN) & F.try_to_date(text, "yyyy-MM-dd").isNotNull()
    if fs.kind == "timestamp":
        return (t == F.lit("STRING")) & text.rlike(UTC_TIMESTAMP_PATTERN) & F.try_to_timestamp(text).isNotNull()
    if fs.kind == "bytes":
        return t == F.lit("STRING")
    if fs.kind in ("record", "map"):
        return t.startswith("OBJECT")
    if fs.kind == "array":
        return t.startswith("ARRAY")
    return F.lit(False)


def _expected(fs: FieldSpec) -> str:
    if fs.kind == "enum":
        return "one of " + "|".join(fs.symbols)
    if fs.kind == "date":
        return "a YYYY-MM-DD date"
    if fs.kind == "timestamp":
        return "an ISO-8601 UTC timestamp"
    if fs.kind in ("int", "long"):
        return f"an integer ({fs.kind})"
    if fs.kind in ("double", "float"):
        return "a number"
    return f"a {fs.kind}"


def record_error(schema: RecordSchema, facts: dict[str, FieldFacts], is_object: Column) -> Column:
    """Null when the payload fits ``schema``, else the first reason it does not.

    A value must be a JSON object; required (non-union) fields must be present
    and non-null; present non-null fields must have their JSON type. Fields
    not in the schema are allowed.
    """
    checks = [F.when(~is_object, F.lit("value is not a JSON object"))]
    for fs in schema.fields:
        f = facts[fs.name]
        missing = f.vtype.isNull() | (f.vtype == F.lit("VOID"))
        if not fs.optional:
            checks.append(F.when(missing, F.lit(f"required field {fs.name} is missing or null")))
        checks.append(
            F.when(~missing & ~F.coalesce(_type_ok(fs, f), F.lit(False)), F.lit(f"field {fs.name} is not {_expected(fs)}"))
        )
    return F.coalesce(*checks)


_FACT_PREFIX = "__pf"


def _field_names(schemas: dict[str, RecordSchema]) -> list[str]:
    return sorted({f.name for s in schemas.values() for f in s.fields})


def with_field_facts(df: DataFrame, schemas: dict[str, RecordSchema], payload: str) -> tuple[DataFrame, dict[str, FieldFacts], list[str]]:
    """Extract every field any schema names once, as columns; returns the frame, facts and helper columns.

    Two stacked projections: the field VARIANTs, then their type names and
    texts. Each extraction happens once per row however many subjects use
    the field, and the per-subject rules afterwards only compare columns.

    The first projection also carries the task id. Being nondeterministic,
    it stops the optimizer from pushing a later filter on the validation
    result below the extraction, which would inline every extraction (and
    the JSON parse) into the filter once per use.
    """
    names = _field_names(schemas)
    value_cols = {n: f"{_FACT_PREFIX}{i}" for i, n in enumerate(names)}
    fields = {c: field_value(F.col(payload), n) for n, c in value_cols.items()}
    fields[f"{_FACT_PREFIX}_obj"] = is_json_object(F.col(payload))
    fields[f"{_FACT_PREFIX}_task"] = F.spark_partition_id()
    out = df.withColumns(fields)
    extra = {}
    for n, c in value_cols.items():
        extra[c + "_t"] = F.schema_of_variant(F.col(c))
        extra[c + "_s"] = F.try_variant_get(F.col(c), "$", "string")
    out = out.withColumns(extra)
    facts = {n: FieldFacts(F.col(c), F.col(c + "_t"), F.col(c + "_s")) for n, c in value_cols.items()}
    helpers = list(value_cols.values()) + list(extra) + [f"{_FACT_PREFIX}_obj", f"{_FACT_PREFIX}_task"]
    return out, facts, helpers


def _by_subject(topic: Column, schemas: dict[str, RecordSchema], branch, otherwise: Column) -> Column:
    subject = subject_of(topic)
    expr = None
    for name in sorted(schemas):
        b = branch(schemas[name])
        expr = F.when(subject == F.lit(name), b) if expr is None else expr.when(subject == F.lit(name), b)
    return otherwise if expr is None else expr.otherwise(otherwise)


def add_validation(
    df: DataFrame,
    schemas: dict[str, RecordSchema],
    topic: str = "topic",
    payload: str = "_payload",
    error: str = "error",
    encoded: str | None = None,
) -> DataFrame:
    """Add ``error``: null exactly when the payload fits the latest schema of its topic's subject.

    ``topic`` is matched exactly (case and spaces matter); a topic without a
    registered subject is an error. With ``encoded`` set, also add the
    payload re-encoded as JSON with exactly its schema's fields in schema
    order (absent optional fields as null, unknown fields dropped).
    """
    out, facts, helpers = with_field_facts(df, schemas, payload)
    is_object = F.col(f"{_FACT_PREFIX}_obj")
    unknown = F.concat(F.lit("no schema registered for subject "), F.coalesce(subject_of(F.col(topic)), F.lit("null")))
    # Reading the task id keeps the barrier column alive through column pruning.
    rules = _by_subject(F.col(topic), schemas, lambda s: record_error(s, facts, is_object), unknown)
    cols = {error: F.when(F.col(f"{_FACT_PREFIX}_task") >= 0, rules)}
    if encoded:
        def encode(s: RecordSchema) -> Column:
            body = F.struct(*[facts[f.name].value.alias(f.name) for f in s.fields])
            return F.to_json(body, {"ignoreNullFields": "false"})

        cols[encoded] = _by_subject(F.col(topic), schemas, encode, F.lit(None).cast("string"))
    return out.withColumns(cols).drop(*helpers)


def field_text(payload: Column, name: str) -> Column:
    """Raw text of a field: a string's content or a number's literal; null when absent or JSON null."""
    v = field_value(payload, name)
    return F.when(F.is_variant_null(v), F.lit(None).cast("string")).otherwise(F.try_variant_get(v, "$", "string"))


def is_json_object(payload: Column) -> Column:
    return F.coalesce(F.schema_of_variant(payload).startswith("OBJECT"), F.lit(False))


def json_type_name(v: Column) -> Column:
    """JSON type of a variant value: string, number, boolean, object, array or null."""
    t = F.schema_of_variant(v)
    return (
        F.when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t == "VOID", "null")
        .when(t.isNotNull(), "number")
    )
