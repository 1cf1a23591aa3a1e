"""Validation of JSON event lines as column expressions (batch and streaming alike).

A line is blank, accepted, or rejected with the first failing reason:

1. not exactly one JSON object under strict JSON: ``JSON invalido``;
2. a required field absent or null: ``campo obrigatorio ausente: <field>``;
3. an id that is not a JSON string or integer of exactly seven ASCII digits:
   ``id_municipio invalido: <value text>``;
4. a rate that is not a JSON number from 0 to 100: ``taxa fora da faixa 0-100: <value text>``.

Parsing uses Spark's variant parser, which is strict about ``NaN``,
``Infinity``, repeated keys and malformed text, but stops after the first
value. Text after the object is detected separately (see ``single_object``).
All fields are pulled from the variant in one pass as a struct of variants,
and each one's JSON type comes from ``schema_of_variant``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trilha.functions.numbers import parse_decimal_text

BLANK = "em_branco"
ACCEPTED = "aceito"
REJECTED = "rejeitado"

INVALID_JSON = "JSON invalido"
MISSING_FIELD = "campo obrigatorio ausente: "
INVALID_ID = "id_municipio invalido: "
RATE_OUT_OF_RANGE = "taxa fora da faixa 0-100: "

# Required fields, in the order they are checked.
REQUIRED_FIELDS: tuple[str, ...] = (
    "evento_id", "publicado_em", "tipo", "ano", "id_municipio", "taxa_alfabetizacao",
)
OPTIONAL_FIELDS: tuple[str, ...] = ("rede_codigo", "media_portugues", "origem")
TEXT_FIELDS = ("evento_id", "publicado_em", "tipo", "origem")
INTEGER_FIELDS = ("ano", "rede_codigo")
NUMBER_FIELDS = ("taxa_alfabetizacao", "media_portugues")
ID_FIELD = "id_municipio"
RATE_FIELD = "taxa_alfabetizacao"
RATE_BOUNDS = (0.0, 100.0)

# Output columns of an accepted event, in order.
EVENT_COLUMNS: tuple[str, ...] = (
    "evento_id", "publicado_em", "tipo", "ano", "id_municipio", "rede_codigo",
    "taxa_alfabetizacao", "media_portugues", "origem",
)

# Leading/trailing whitespace in the Unicode sense, plus the ASCII separators.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"
# A JSON string literal (possessive, so long strings do not recurse).
_STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'
_NOT_BRACKET = r"[^\[\]{}]"
_FLAT_OBJECT = r"\A\{[^\[\]{}]*+\}\z"
_JSON_SCALAR = r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false)"
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def trimmed_line(line: Column) -> Column:
    """The line without leading and trailing whitespace.

    The regular expression only runs when the first or last character is
    whitespace; most lines have none.
    """
    edge = F.concat(F.substring(line, 1, 1), F.substring(line, -1, 1))
    return F.when(edge.rlike(r"(?U)[\s\x{1c}-\x{1f}]"), F.regexp_replace(line, _EDGE_SPACE, "")).otherwise(line)


def _count_of(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def _brackets(blanked: Column) -> Column:
    return F.regexp_replace(blanked, _NOT_BRACKET, "")


def blank_strings(text: Column) -> Column:
    """``text`` with every JSON string literal replaced by ``""``."""
    return F.regexp_replace(text, _STRING_LITERAL, '""')


def single_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` is exactly one JSON object (``parsed`` is its variant parse).

    The parser accepted a valid object at the start of ``text``. If the line
    holds no bracket but one brace at either end, those are the object's own,
    so the object spans the whole line. Otherwise string literals are
    blanked and the line must end with ``}`` and hold as many brackets as the
    parsed object re-serialised, so any trailing bracket or token is caught.
    """
    blanked = blank_strings(text)
    exact = blanked.endswith("}") & (
        F.length(_brackets(blanked)) == F.length(_brackets(blank_strings(F.to_json(parsed))))
    )
    # A conditional, unlike "or", never blanks the strings of a line that doesn't need it.
    return F.when(parsed.isNull() | ~text.startswith("{"), False).when(text.rlike(_FLAT_OBJECT), True).otherwise(exact)


def _json_type(field: Column) -> Column:
    return F.schema_of_variant(field)


def _is_integer(t: Column) -> Column:
    return t.isin(*_INTEGER_TYPES)


def _is_number(t: Column) -> Column:
    return _is_integer(t) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")


def _own_scalar(text: Column, name: str) -> Column:
    """The number or boolean that the line's object itself has under ``name``, as written; else empty.

    The line is cut behind each such key. Only where one bracket is open before
    the key does it belong to the object itself and not to a nested one.
    """
    def step(state: Column, part: Column) -> Column:
        blanked = blank_strings(part)
        opened = _count_of(blanked, "{") + _count_of(blanked, "[") - _count_of(blanked, "}") - _count_of(blanked, "]")
        own = F.when(state["depth"] == 1, F.regexp_extract(part, "^" + _JSON_SCALAR, 1)).otherwise(state["raw"])
        return F.struct((state["depth"] + opened).alias("depth"), own.alias("raw"))

    parts = F.split(text, r'(?<!\\)"' + name + r'"\s*:\s*', -1)
    return F.aggregate(parts, F.struct(F.lit(0).alias("depth"), F.lit("").alias("raw")), step)["raw"]


def _written_text(text: Column, name: str, field: Column, t: Column) -> Column:
    """The field's value text: a string's content, else the JSON text as written in the line."""
    raw = _own_scalar(text, name)
    canonical = F.to_json(field)
    same = F.to_json(F.try_parse_json(raw)) == canonical
    return (
        F.when(t == "STRING", F.try_variant_get(field, "$", "string"))
        .when((raw != "") & same, raw)
        .otherwise(canonical)
    )


def keep_in_place(col: Column) -> Column:
    """``col`` unchanged, but anchored so the optimizer cannot copy its definition elsewhere.

    A filter on ``estado`` would otherwise be pushed below the validation
    projection with the whole validation inlined into it, running it twice
    per line and bloating generated code. Referencing the (non-deterministic)
    partition id keeps the projection where it is; the value is unaffected.
    """
    return F.when(F.spark_partition_id() >= 0, col)


def classify(df: DataFrame, line: str = "linha", lenient: bool = False) -> DataFrame:
    """Add ``estado``, ``motivo``, ``conteudo`` (trimmed line) and the event fields.

    Event fields are typed as stored for accepted events: text fields when JSON
    strings, integer fields when JSON integers, numbers when JSON numbers,
    otherwise null; ``id_municipio`` is its seven-digit text. With ``lenient``, an
    id may have white space around it and a rate may be a number written as text.
    The work is staged in a few projections so each costly expression runs once per line.
    """
    fields = REQUIRED_FIELDS + OPTIONAL_FIELDS
    text = F.col("conteudo")
    staged = df.withColumn("conteudo", trimmed_line(F.col(line)))
    staged = staged.withColumn("__v", F.when(text != "", F.try_parse_json(text)))
    staged = staged.withColumn("__ok", F.coalesce(single_object(text, F.col("__v")), F.lit(False)))
    staged = staged.withColumns(
        {f"__f_{n}": F.when(F.col("__ok"), F.try_variant_get(F.col("__v"), f"$.{n}", "variant")) for n in fields}
    )
    staged = staged.withColumns({f"__t_{n}": _json_type(F.col(f"__f_{n}")) for n in fields})
    f = {n: F.col(f"__f_{n}") for n in fields}
    t = {n: F.col(f"__t_{n}") for n in fields}
    tid, trate = t[ID_FIELD], t[RATE_FIELD]

    absent = F.coalesce(*[F.when(f[n].isNull() | F.is_variant_null(f[n]), F.lit(MISSING_FIELD + n))
                          for n in REQUIRED_FIELDS])
    id_string = F.try_variant_get(f[ID_FIELD], "$", "string")
    id_text = F.when(tid == "STRING", trimmed_line(id_string) if lenient else id_string).when(
        _is_integer(tid), F.try_variant_get(f[ID_FIELD], "$", "bigint").cast("string")
    )
    rate_number = F.when(_is_number(trate), F.try_variant_get(f[RATE_FIELD], "$", "double"))
    if lenient:
        rate_number = rate_number.when(trate == "STRING", parse_decimal_text(F.try_variant_get(f[RATE_FIELD], "$", "string")))
    staged = staged.withColumns({"__absent": absent, "__id": id_text, "__rate": rate_number})
    id_ok = F.coalesce(F.col("__id").rlike(r"\A[0-9]{7}\z"), F.lit(False))
    rate = F.col("__rate")
    rate_ok = F.coalesce((rate >= F.lit(RATE_BOUNDS[0])) & (rate <= F.lit(RATE_BOUNDS[1])), F.lit(False))

    blank = text == ""
    reason = (
        F.when(blank, F.lit(None).cast("string"))
        .when(~F.col("__ok"), F.lit(INVALID_JSON))
        .when(F.col("__absent").isNotNull(), F.col("__absent"))
        .when(~id_ok, F.concat(F.lit(INVALID_ID), _written_text(text, ID_FIELD, f[ID_FIELD], tid)))
        .when(~rate_ok, F.concat(F.lit(RATE_OUT_OF_RANGE), _written_text(text, RATE_FIELD, f[RATE_FIELD], trate)))
    )
    staged = staged.withColumn("motivo", reason)
    staged = staged.withColumn(
        "estado",
        F.when(blank, F.lit(BLANK)).when(F.col("motivo").isNotNull(), F.lit(REJECTED)).otherwise(F.lit(ACCEPTED)),
    )
    staged = staged.withColumn("estado", keep_in_place(F.col("estado")))
    typed = {}
    for n in TEXT_FIELDS:
        typed[n] = F.when(t[n] == "STRING", F.try_variant_get(f[n], "$", "string"))
    for n in INTEGER_FIELDS:
        typed[n] = F.when(_is_integer(t[n]), F.try_variant_get(f[n], "$", "bigint"))
    for n in NUMBER_FIELDS:
        typed[n] = F.when(_is_number(t[n]), F.try_variant_get(f[n], "$", "double"))
    typed[ID_FIELD], typed[RATE_FIELD] = F.col("__id"), F.col("__rate")
    accepted = F.col("estado") == ACCEPTED
    out = staged.withColumns({n: F.when(accepted, typed[n]) for n in EVENT_COLUMNS})
    helpers = [c for c in out.columns if c.startswith("__")]
    return out.drop(*helpers)


def line_states(df: DataFrame, position: str = "posicao", line: str = "linha") -> DataFrame:
    """One row per line: position, ``estado`` and ``motivo``."""
    return classify(df, line).select(position, "estado", "motivo")


def accepted_events(classified: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The typed fields of accepted lines, plus any ``extra`` columns."""
    return classified.filter(F.col("estado") == ACCEPTED).select(*EVENT_COLUMNS, *extra)


def rejected_lines(classified: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Reason and trimmed content of rejected lines, plus any ``extra`` columns."""
    return classified.filter(F.col("estado") == REJECTED).select("motivo", "conteudo", *extra)


def reason_kind(reason: Column) -> Column:
    """The reason up to its first ``': '``, or the whole reason when it has none."""
    return F.when(F.instr(reason, ": ") > 0, F.substring_index(reason, ": ", 1)).otherwise(reason)
