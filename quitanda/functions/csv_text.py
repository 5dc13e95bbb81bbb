"""Parse raw CSV text stored in a column.

Spark's CSV reader works on files and does not expose a record's field count, so whole-file text is split
with regular expressions instead. Their quantifiers are possessive: matching takes linear time and
constant stack space regardless of field length.

Every function takes a column name or a SQL expression.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# RFC 4180 syntax. A quote opens a quoted field only as the field's first character.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
# An optionally quoted field with no embedded quotes, commas or line breaks. Most records have only such fields.
_PLAIN_FIELD_PATTERN = r'(?:"[^",\r\n]*+"|[^",\r\n]*+)'
_BYTE_ORDER_MARK = "\ufeff"


def _strip_bom(content: str) -> str:
    return f"if(startswith({content}, '{_BYTE_ORDER_MARK}'), substring({content}, 2), {content})"


def _is_quoted(field: str) -> str:
    return f"""{field} LIKE '"%"'"""


def _strip_outer_quotes(field: str) -> str:
    return f"substring({field}, 2, length({field}) - 2)"


def records(content: str) -> Column:
    """Split file content into raw records, including the header and skipping empty lines."""
    return expr(f"regexp_extract_all({_strip_bom(content)}, r'{_RECORD_PATTERN}', 0)")


def _is_plain(record: str) -> str:
    return rf"""(NOT contains({record}, '"') OR {record} RLIKE r'^{_PLAIN_FIELD_PATTERN}(?:,{_PLAIN_FIELD_PATTERN})*+\z')"""


def _remove_quotes(record: str) -> str:
    return f"""replace({record}, '"', '')"""


def _parse_quoted_record(record: str) -> str:
    raw_fields = f"regexp_extract_all(concat({record}, ','), r'({_FIELD_PATTERN}),', 1)"
    value = f"""if({_is_quoted("field")}, replace({_strip_outer_quotes("field")}, '""', '"'), field)"""
    return f"transform({raw_fields}, field -> {value})"


def fields(record: str) -> Column:
    """Split a record into unquoted, otherwise unchanged field values."""
    return expr(
        f"if({_is_plain(record)}, split({_remove_quotes(record)}, ','), {_parse_quoted_record(record)})"
    )


def safe_line(record: str) -> Column:
    """Sanitise a record for line-based readers, producing a single line with no escapes."""
    value = """replace(value, '"', chr(39))"""
    quoted = f"""if(contains(value, ','), concat('"', {value}, '"'), {value})"""
    joined = (
        f"array_join(transform({_parse_quoted_record(record)}, value -> {quoted}), ',')"
    )
    one_line = rf"regexp_replace({joined}, r'\r\n?|\n', ' ')"
    return expr(
        f"replace(if({_is_plain(record)}, {_remove_quotes(record)}, {one_line}), chr(92), '/')"
    )


def split_physical_lines(content: str) -> Column:
    """Split file content on every line break, including those inside quotes."""
    return expr(rf"split({_strip_bom(content)}, r'[\r\n]+')")


def trim_and_unquote(field: str) -> Column:
    """Strip padding and one pair of surrounding quotes from a field."""
    trimmed = f"trim({field})"
    return expr(
        f"if({_is_quoted(trimmed)}, trim({_strip_outer_quotes(trimmed)}), {trimmed})"
    )
