"""Order lines that land as CSV text, one record per row beside its file's header line.

Senders order and choose their columns freely, so every record is read by the
header it came with. A record is sound only if it follows the quoting rules,
has as many fields as its header and every field parses exactly; the others
are set aside with their text and the first fault found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.schemas import EXTRACT_COLUMNS, EXTRACT_FIELDS

# Values of columns that a file doesn't have; other absent columns are null.
ABSENT = {"quantity": 1, "discount": 0}

# One field and the comma after it, right behind the field before.
_FIELD = r'\G(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+),'
_FORMS = {
    T.DateType: r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    T.IntegerType: r"^-?[0-9]+\z",
    T.DecimalType: r"^-?[0-9]+(\.[0-9]{1,2})?\z",
}


def _unquoted(field: Column) -> Column:
    """The value of a field that ends in its comma; null if it is empty."""
    quoted = F.replace(F.substring(field, F.lit(2), F.char_length(field) - 3), F.lit('""'), F.lit('"'))
    plain = F.substring(field, F.lit(1), F.char_length(field) - 1)
    return F.nullif(F.when(field.startswith('"'), quoted).otherwise(plain), F.lit(""))


def parse_records(records: DataFrame) -> DataFrame:
    """Each record's error and its 19 extract fields, beside the columns of ``records``.

    Header lines, their repetitions and blank records give no row. ``error`` is
    'syntax' for a quote or line break outside a quoted field, 'fields' for a
    wrong number of fields, else the first extract column whose field doesn't
    parse, else null. A record with an error has no fields. Of columns that a
    header names twice the first counts; unknown ones are ignored.
    """
    split = (
        records.where("text <> '' and text <> header")
        .withColumn("_names", F.split("header", ","))
        .withColumn("_fields", F.regexp_extract_all(F.concat("text", F.lit(",")), F.lit(_FIELD), F.lit(0)))
    )
    values = split.withColumn("_values", F.transform("_fields", _unquoted)).withColumns(
        {f"_{c}": F.get("_values", (F.array_position("_names", c) - 1).cast("int")) for c in EXTRACT_COLUMNS}
    )
    typed = {}
    for field in EXTRACT_FIELDS.fields:
        value = F.col(f"_{field.name}")
        form = _FORMS.get(type(field.dataType))
        typed[field.name] = F.when(value.rlike(form), value.try_cast(field.dataType)) if form else value
    parsed = values.withColumns(typed)
    error = F.coalesce(
        F.when(F.char_length(F.array_join("_fields", "")) != F.char_length("text") + 1, F.lit("syntax")),
        F.when(F.size("_fields") != F.size("_names"), F.lit("fields")),
        *[F.when(F.col(f"_{c}").isNotNull() & F.col(c).isNull(), F.lit(c)) for c in EXTRACT_COLUMNS],
    )
    found = parsed.withColumn("error", error)
    fields = []
    for field in EXTRACT_FIELDS.fields:
        value = F.col(field.name)
        if field.name in ABSENT:
            absent = ~F.array_contains("_names", field.name)
            value = F.when(absent, F.lit(ABSENT[field.name]).cast(field.dataType)).otherwise(value)
        fields.append(F.when(F.col("error").isNull(), value).alias(field.name))
    return found.select(*records.columns, "error", *fields)
