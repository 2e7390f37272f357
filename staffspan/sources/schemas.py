"""Input schema definitions and validation."""

from collections import defaultdict
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffspan.functions.dates import parse_date
from staffspan.functions.text import empty_as_null, legal_name

Schema = Mapping[str, str]

EXTRACT_SCHEMA: Schema = {
    "txn_id": "bigint",
    "person_id": "bigint",
    "empl_record": "int",
    "eff_date": "string",
    "eff_seq": "int",
    "in_program": "string",
    "reason_descr": "string",
    "appt_type": "string",
    "empl_class": "string",
    "pay_status": "string",
    "position_no": "bigint",
    "work_region": "string",
    "weekly_hours": "decimal(4,2)",
    "entered_on": "date",
    "remarks": "string",
    "data_update_date": "date",
}

# Pass-through columns that are not required to build the reporting tables.
EXTRACT_OPTIONAL_COLUMNS = ("work_region", "weekly_hours", "entered_on", "remarks")

CHANGES_SCHEMA: Schema = {
    "change_id": "bigint",
    "change_kind": "string",
    "changed_at": "timestamp_ntz",
    **EXTRACT_SCHEMA,
}

TRACKER_SCHEMA: Schema = dict.fromkeys(
    (
        "pn_id",
        "position_ref",
        "job_title",
        "branch_name",
        "work_region",
        "approved_on",
        "notes",
    ),
    "string",
)
TRACKER_OPTIONAL_COLUMNS = (
    "job_title",
    "branch_name",
    "work_region",
    "approved_on",
    "notes",
)

POSITION_LIST_SCHEMA: Schema = dict.fromkeys(
    (
        "position_code",
        "location_address",
        "city",
        "class_code",
        "job_title",
        "reports_to",
    ),
    "string",
)
POSITION_LIST_OPTIONAL_COLUMNS = ("job_title", "reports_to")

DELIVERIES_SCHEMA: Schema = {
    "file_id": "bigint",
    "file_kind": "string",
    "file_name": "string",
    "delivered_at": "timestamp_ntz",
    "csv_text": "string",
}

# Input schemas keyed by table name.
TABLE_SCHEMAS = {
    "hr_transactions": EXTRACT_SCHEMA,
    "hr_updates": CHANGES_SCHEMA,
    "position_tracker": TRACKER_SCHEMA,
    "position_list": POSITION_LIST_SCHEMA,
    "position_files": DELIVERIES_SCHEMA,
}

# Source types that may be cast to each declared type.
_INTEGER_SOURCE_TYPES = ("tinyint", "smallint", "int", "bigint", "string")
_ALLOWED_CASTS = {
    "int": _INTEGER_SOURCE_TYPES,
    "bigint": _INTEGER_SOURCE_TYPES,
    "date": ("timestamp", "timestamp_ntz", "string"),
    "string": ("date",),
}


class SchemaError(ValueError):
    """Raised when input columns are missing, have the wrong type or collide after name cleaning."""


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark identifier so that it may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def get_unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def clean_column_names(
    df: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Sanitize column names, raising ``SchemaError`` on a case-insensitive collision.

    ``renames`` maps cleaned names, matched case-insensitively, to their replacements.
    """
    replacements = {old.lower(): new for old, new in (renames or {}).items()}
    clean_names = [
        replacements.get(name.lower(), name) for name in map(legal_name, df.columns)
    ]
    raw_names_by_key = defaultdict(list)
    for raw_name, name in zip(df.columns, clean_names):
        raw_names_by_key[name.lower()].append(raw_name)
    collisions = [
        raw_names for raw_names in raw_names_by_key.values() if len(raw_names) > 1
    ]
    if collisions:
        raise SchemaError(f"column names collide once cleaned: {collisions}")
    return df if clean_names == df.columns else df.toDF(*clean_names)


def conform_to_schema(
    df: DataFrame,
    schema: Schema,
    optional_columns: Collection[str] = (),
    source_names: Mapping[str, str] | None = None,
    rejects: str | None = None,
) -> DataFrame:
    """Clean column names, validate the columns against ``schema`` and cast them to its types.

    ``source_names`` maps declared column names to source names, where they differ. Undeclared
    columns pass through. All validation errors are reported together, before any row is read.

    Values that fail to cast become null. If ``rejects`` is set, a column of that name lists each
    row's cast failures as ``name=text``, or is null if there are none. Empty strings do not count
    as failures.
    """
    aliases = source_names or {}
    df = clean_column_names(
        df, {legal_name(aliases.get(name, name)): name for name in schema}
    )
    actual_types = dict(df.dtypes)
    mismatched_columns = [
        name for name, dtype in schema.items() if actual_types.get(name, dtype) != dtype
    ]
    errors = [
        f"{name} is missing"
        for name in schema
        if name not in {*actual_types, *optional_columns}
    ]
    errors += [
        f"{name} is {actual_types[name]}, not {schema[name]}"
        for name in mismatched_columns
        if actual_types[name] not in _ALLOWED_CASTS.get(schema[name], ())
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    casts = {
        name: _cast_column(name, actual_types[name], schema[name])
        for name in mismatched_columns
    }
    if rejects:
        casts[rejects] = _describe_cast_failures(casts)
    return df.withColumns(casts) if casts else df


def _cast_column(name: str, source_type: str, target_type: str) -> Column:
    if (source_type, target_type) == ("string", "date"):
        return F.coalesce(parse_date(name), F.col(name).try_cast("date"))
    if (source_type, target_type) == ("date", "string"):
        return F.date_format(name, "M/d/yyyy")
    return F.col(name).try_cast(target_type)


def _describe_cast_failures(casts: Mapping[str, Column]) -> Column:
    failures = []
    for name, cast_value in casts.items():
        raw_value = empty_as_null(F.col(name).cast("string"))
        failures.append(
            F.when(cast_value.isNull(), F.concat(F.lit(f"{name}="), raw_value))
        )
    return empty_as_null(F.concat_ws("; ", *failures))
