"""Reading texts that must each be one well-typed JSON object.

``from_json`` alone is lenient: it stops after the first object, and turns a
number into text where text is expected.  So each text is parsed as the only
element of an array, and fields that must hold text are read as variants,
which remember their type.  Keys that the schema doesn't name are skipped,
whatever they hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CORRUPT = "_corrupt_record"


def read_objects(df: DataFrame, text: str, schema: T.StructType, name: str = "_object") -> DataFrame:
    """Add ``name``: the object that column ``text`` holds, read with ``schema``.

    It is NULL if the text is anything but one JSON object, or if a value
    doesn't have its type.  Text fields are given as variants; check them with
    :func:`is_text`.
    """
    wrapped = T.StructType([T.StructField("only", T.ArrayType(schema)), T.StructField(_CORRUPT, T.StringType())])
    parsed = F.from_json(F.concat(F.lit('{"only":['), F.col(text), F.lit("]}")), wrapped,
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
                          "allowNonNumericNumbers": "false"})
    p = F.col("_parsed")
    whole = p[_CORRUPT].isNull() & (F.size(p["only"]) == 1)
    # The optimizer copies plain expressions into every filter above them; it leaves generated rows alone,
    # so each text is parsed once.
    return (df.withColumn("_parsed", F.explode(F.array(parsed)))
              .withColumn(name, F.when(whole, F.get(p["only"], F.lit(0)))).drop("_parsed"))


def is_text(value: Column) -> Column:
    """Whether a variant is a JSON string, ``null`` or absent."""
    return F.coalesce(F.schema_of_variant(value).isin("STRING", "VOID"), F.lit(True))


def is_finite(record: Column, fields: T.StructType) -> Column:
    """Whether no number of a record overflowed to infinity."""
    out = F.lit(True)
    for f in fields:
        if isinstance(f.dataType, T.DoubleType):
            out = out & F.coalesce(F.abs(record[f.name]) < float("inf"), F.lit(True))
    return out


def with_variants(fields: T.StructType, *names: str) -> T.StructType:
    """``fields`` with the named ones read as variants."""
    return T.StructType([T.StructField(f.name, T.VariantType() if f.name in names else f.dataType) for f in fields])
