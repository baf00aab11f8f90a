"""Fields of single-line CSV and JSON records, read strictly; every scan and staging uses these."""

from __future__ import annotations

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlake.functions._util import computed_once
from hostlake.schemas import FIELD_LIST

#: A field in double quotes loses them, and a doubled quote inside it is one quote.
CSV_OPTIONS = {"header": "false", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

#: JSON as the standard has it.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

#: Dates and times as ISO 8601 writes them.
ISO_TIME = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?\z"


def csv_record(line: Column, n_fields: int) -> Column:
    """The first ``n_fields`` fields of a header-less record as ``_c0``, ``_c1``, ...; null past its end."""
    return F.from_csv(line, ", ".join(f"_c{i} STRING" for i in range(n_fields)), CSV_OPTIONS)


def csv_fields(line: Column) -> Column:
    """All fields of a header-less record as ``name, text``, named ``_c0``, ``_c1``, ...; an empty one is null."""
    quoted = r'"[^"]*+(?:""[^"]*+)*+"(?=,|\z)'
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({quoted}|[^,]*+)"), F.lit(1))

    def named(field: Column, at: Column) -> Column:
        inner = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        text = F.when(field.rlike(f"^{quoted}"), inner).otherwise(field)
        return F.struct(F.concat(F.lit("_c"), at).alias("name"), F.nullif(text, F.lit("")).alias("text"))

    return F.transform(fields, named)


def json_members(line: Column) -> Column:
    """All members of the line's JSON object as ``name, text``; null if the line is anything but one JSON object.

    A string gives its text, null gives null, and all else stands as written in the line, which
    no built-in function keeps. If a name occurs twice, its last member counts.
    """

    def refuse(constant: str):
        raise ValueError(constant)

    def members(text: str, decoder: json.JSONDecoder) -> dict[str, str | None]:
        skip = json.decoder.WHITESPACE.match
        found, at = {}, skip(text, 0).end()
        if text[at : at + 1] != "{":
            raise ValueError("not an object")
        at = skip(text, at + 1).end()
        more = text[at : at + 1] != "}"
        while more:
            if text[at : at + 1] != '"':
                raise ValueError("no name")
            name, at = json.decoder.scanstring(text, at + 1, True)
            at = skip(text, at).end()
            if text[at : at + 1] != ":":
                raise ValueError("no value")
            at = skip(text, at + 1).end()
            value, end = decoder.raw_decode(text, at)
            found[name] = value if value is None or text[at] == '"' else text[at:end]
            at = skip(text, end).end()
            more = text[at : at + 1] == ","
            at = skip(text, at + 1).end() if more else at
        if text[at : at + 1] != "}" or skip(text, at + 1).end() < len(text):
            raise ValueError("no end")
        return found

    def split(lines: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=refuse)
        names, texts, ends, missing = [], [], [0], []
        for line in lines.to_pylist():
            try:
                found = members(line, decoder) if line is not None else None
            except (ValueError, RecursionError):
                found = None
            for name, text in (found or {}).items():
                # Half a surrogate pair is no text.
                names.append(name.encode(errors="replace").decode())
                texts.append(text if text is None else text.encode(errors="replace").decode())
            missing.append(found is None)
            ends.append(len(names))
        pairs = pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(texts, pa.string())], ["name", "text"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs, mask=pa.array(missing, pa.bool_()))

    return F.arrow_udf(split, FIELD_LIST)(line)


def json_record(line: Column, fields: Sequence[str]) -> Column:
    """The named fields of the line's JSON object as variants; null if the line is anything but one JSON object.

    The line is parsed once, in a list with an end mark after it, so text that follows the object
    doesn't go unnoticed. The mark is a hash of the line: nothing in the line can stand for it.
    If a name occurs twice, its last member counts.
    """
    end = "end"
    while end in fields:
        end += "_"
    mark = F.xxhash64(line).cast("string")
    entry = T.StructType([*(T.StructField(f, T.VariantType()) for f in dict.fromkeys(fields)), T.StructField(end, T.StringType())])
    marked = F.concat(F.lit("["), line, F.lit(f',{{"{end}":"'), mark, F.lit('"}]'))
    parsed = F.from_json(marked, T.ArrayType(entry), JSON_OPTIONS)
    return computed_once(parsed, lambda found: F.when((F.size(found) == 2) & (F.get(found, F.lit(1))[end] == mark), F.get(found, F.lit(0))))


def json_text(record: Column, name: str) -> tuple[Column, Column]:
    """A text field, and whether the field holds something else; absent and null are null."""
    value = record[name]
    kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    return F.when(kind == "STRING", F.try_variant_get(value, "$", "string")), ~kind.isin("STRING", "VOID")


def json_text_field(line: Column, name: str) -> Column:
    """The text field ``name`` of the line's JSON object; null if there is none."""
    return computed_once(json_record(line, [name]), lambda record: json_text(record, name)[0])


def json_number(record: Column, name: str) -> tuple[Column, Column]:
    """A number field as a double, and whether the field holds something else."""
    value = record[name]
    kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    number = kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    return F.when(number, F.try_variant_get(value, "$", "double")), ~(number | (kind == "VOID"))
