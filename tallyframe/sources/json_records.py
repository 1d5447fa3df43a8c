"""JSON records: rendering rows as JSON objects and taking named fields out of JSON
text. Parsing goes through Spark's VARIANT type, so malformed or cut-off text gives
null instead of an error and each member's JSON type can be checked."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END_MARK = "end of the parsed text"


def to_json_records(df: DataFrame, cols: Sequence[str], date_format: str = "yyyy-MM-dd") -> Column:
    """A JSON object per row with the given columns; dates as ISO text; nulls kept."""
    fields = []
    for c in cols:
        dtype = df.schema[c].dataType.simpleString()
        fields.append(F.date_format(c, date_format).alias(c) if dtype == "date" else F.col(c))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def parse_object(text: Column) -> Column:
    """The members of text as map<string, variant> when it is one complete JSON object,
    else null. A repeated member is there each time."""
    # The parser ignores what follows a value, so the text is parsed as the first of two
    # array elements: anything left over breaks the array or moves the second one.
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END_MARK}":0}}]')), "array<map<string,variant>>",
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    alone = (F.size(pair) == 2) & F.map_contains_key(F.get(pair, F.lit(1)), END_MARK)
    return F.when(alone, F.get(pair, F.lit(0)))


def string_member(obj: Column, name: str) -> Column:
    """The decoded string value of member ``name``, the last one if it is repeated; null
    when absent, JSON null or not a string."""
    found = F.filter(F.map_entries(obj), lambda entry: entry["key"] == name)
    member = F.try_element_at(found, F.lit(-1))["value"]
    return F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get(member, "$", "string"))
