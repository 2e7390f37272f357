"""Column name sanitization and CSV parsing for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
_WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Characters that table formats do not allow in column names.
_ILLEGAL_IN_NAMES = ";{}()\n\t="

_NAME_TRANSLATION = str.maketrans(" ", "_", _ILLEGAL_IN_NAMES)


def legal_name(name: str) -> str:
    """Trim ``name``, remove illegal characters and replace spaces with underscores."""
    return name.strip(_WHITESPACE).translate(_NAME_TRANSLATION)


def legal_name_of(name: Column) -> Column:
    """Apply the ``legal_name`` rules to column values, such as headers of incoming files."""
    return F.translate(F.btrim(name, F.lit(_WHITESPACE)), " " + _ILLEGAL_IN_NAMES, "_")


def empty_as_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase free text. Null becomes an empty string."""
    return F.coalesce(F.lower(F.btrim(text, F.lit(_WHITESPACE))), F.lit(""))


def words(text: Column | str) -> Column:
    """Tokenize free text into distinct lowercase words."""
    return F.array_distinct(F.array_remove(F.split(normalize_text(text), r"\s+"), ""))


def split_csv_lines(text: Column | str) -> Column:
    """Split file contents into non-empty lines, stripping any leading byte order mark."""
    return F.array_remove(F.split(F.regexp_replace(text, "\\A\ufeff", ""), "\r?\n"), "")


def csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, keeping quoted commas and removing enclosing double quotes."""
    field_pattern = r'"?((?<=")[^"]*(?=",)|[^,]*)"?,'
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(field_pattern), 1)
