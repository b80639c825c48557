"""Quote validation and field parsing for CSV records.

A record is well quoted if each field either has no double quotes or is fully quoted, with embedded quotes doubled.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    length,
    lit,
    regexp_extract_all,
    replace,
    substr,
    when,
)

_UNCLOSED_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+'
_QUOTED_FIELD = f'{_UNCLOSED_QUOTED_FIELD}"'
_FIELD = rf'(?:{_QUOTED_FIELD}|[^",]*+)'
_WELL_QUOTED_RECORD = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_BOUNDED_RECORD_TEMPLATE = rf"^{_FIELD}(?:,{_FIELD}){{0,%d}}+\z"
_FIELD_AND_COMMA = rf"({_QUOTED_FIELD}|[^,]*+),"
_UNTERMINATED_RECORD = (
    rf'^(?:(?:{_QUOTED_FIELD}|(?!"))[^,]*+,)*+{_UNCLOSED_QUOTED_FIELD}\z'
)


def is_well_quoted(record: Column) -> Column:
    return record.rlike(_WELL_QUOTED_RECORD)


def record_pattern(max_fields: Column) -> Column:
    """Build a regex that matches well-quoted records with at most `max_fields` fields."""
    return format_string(_BOUNDED_RECORD_TEMPLATE, max_fields - 1)


def ends_inside_quotes(prefix: Column) -> Column:
    """Return whether a record prefix ends inside a quoted field. Only a quote at the start of a field opens one."""
    return prefix.rlike(_UNTERMINATED_RECORD)


def split_fields(record: Column | str) -> Column:
    """Split a record into fields, preserving their quotes."""
    return regexp_extract_all(concat(record, lit(",")), lit(_FIELD_AND_COMMA))


def unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
