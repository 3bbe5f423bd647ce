"""Declared schemas of the source tables. Timestamps are wall-clock times without a time zone."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
STRING = StringType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_JOBS = _table(
    jobid=BIGINT,
    userid=STRING,
    docid=BIGINT,
    session_history_id=BIGINT,
    type=STRING,
    module_name=STRING,
    job_impl=STRING,
    state=STRING,
    started=TIMESTAMP_NTZ,
    starttime=BIGINT,
    endtime=BIGINT,
    total_work=BIGINT,
    pages=STRING,
)
_CHANGE = _table(change_id=BIGINT, changed_at=TIMESTAMP_NTZ, deleted=BOOLEAN)

SCHEMAS = {
    "actions": _table(
        user_id=BIGINT,
        user_name=STRING,
        type_id=INT,
        time=TIMESTAMP_NTZ,
        loaded_at=TIMESTAMP_NTZ,
    ),
    "jobs": _JOBS,
    "job_changes": StructType(_CHANGE.fields + _JOBS.fields),
    "images": _table(image_id=BIGINT, created=TIMESTAMP_NTZ),
    "doc_pages": _table(pageid=BIGINT, docid=BIGINT, image_id=BIGINT),
    "doc_md": _table(docid=BIGINT, uploader=STRING),
    "session_history": _table(session_history_id=BIGINT, useragent=STRING),
    "htr": _table(htr_id=BIGINT, created=TIMESTAMP_NTZ, nr_of_words=BIGINT),
    "users": _table(
        user_id=BIGINT, user_name=STRING, created=TIMESTAMP_NTZ, is_active=BOOLEAN
    ),
    "report_requests": _table(
        request_id=BIGINT, launched_at=TIMESTAMP_NTZ, days_arg=STRING
    ),
    "report_recipients": _table(recipient_id=BIGINT, address=STRING),
}

JOB_COLUMNS = tuple(_JOBS.names)

# Source tables for the upload metrics and for the full usage report
UPLOAD_TABLES = ("images", "doc_pages", "doc_md", "jobs", "session_history")
REPORT_TABLES = ("actions", *UPLOAD_TABLES, "htr", "users")

# The event-time column used to assign each table's rows to a report period
TIME_COLUMNS = {
    "actions": "time",
    "jobs": "started",
    "images": "created",
    "htr": "created",
    "users": "created",
}


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise if a declared column is missing or has the wrong type. Extra columns are allowed.

    Passing the declared schema to the reader is not enough: Spark reads a missing column as nulls,
    and the report would silently show zeros.
    """
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table]:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            declared = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {declared}")
    if errors:
        raise SchemaMismatchError(f"table {table}: {'; '.join(errors)}")
