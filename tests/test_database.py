"""Tests for JDBC reads, using an in-memory Derby database embedded in the test JVM."""

import re
import uuid
from datetime import date, datetime

import pytest

from quilltally.functions.actions import IS_REPORTED
from quilltally.plans.loading.incremental import actions_incremental_load
from quilltally.plans.report.figures import runtime_totals
from quilltally.sources.database import Database
from quilltally.sources.schemas import (
    BIGINT,
    BOOLEAN,
    INT,
    SCHEMAS,
    STRING,
    TIMESTAMP_NTZ,
    SchemaMismatchError,
)
from quilltally.sources.tables import read_table
from tests import week
from tests.support import make_arrow_table, get_physical_plan, collect_sorted_rows

SQL_TYPES = {
    BIGINT: "DECIMAL(19)",
    INT: "SMALLINT",
    STRING: "VARCHAR(9000)",
    BOOLEAN: "BOOLEAN",
    TIMESTAMP_NTZ: "TIMESTAMP",
}


def sql_value(value):
    if value is None:
        return "NULL"
    if isinstance(value, str | datetime):
        return "'" + str(value).replace("'", "''") + "'"
    return str(value)


@pytest.fixture
def create_database(spark):
    """Return a database factory. It uses unquoted SQL identifiers, so column names are uppercase."""

    def create(types=SQL_TYPES, names=None, **tables):
        url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            f"{url};create=true"
        )
        statement = connection.createStatement()
        for table, records in tables.items():
            name = (names or {}).get(table, table)
            columns = ", ".join(
                f"{field.name} {types[field.dataType]}" for field in SCHEMAS[table]
            )
            statement.execute(f"CREATE TABLE {name} ({columns})")
            for row in collect_sorted_rows(make_arrow_table(table, records)):
                statement.execute(
                    f"INSERT INTO {name} VALUES ({', '.join(map(sql_value, row))})"
                )
        connection.close()
        return url

    return create


@pytest.mark.parametrize("text_type", ["VARCHAR(30)", "CLOB"])
def test_string_comparisons_are_not_pushed_down(spark, create_database, text_type):
    """Derby ignores trailing spaces when comparing VARCHARs and cannot compare CLOBs at all."""
    base_job = {"job_impl": "CITlabHtrJob", "started": "2024-01-05"}
    jobs = [
        {**base_job, "state": state, "total_work": 1}
        for state in ("FINISHED", "FINISHED ")
    ]
    url = create_database(types={**SQL_TYPES, STRING: text_type}, jobs=jobs)
    totals = runtime_totals(spark, Database(url), week.AS_OF, 7)
    assert dict(collect_sorted_rows(totals, "engine", "work_units"))["htr"] == 1


def test_numeric_and_null_predicates_are_pushed_down(spark, create_database):
    actions = read_table(
        spark, Database(create_database(**week.INPUT_TABLES)), "actions"
    )
    filtered_actions = actions.filter(
        f"{IS_REPORTED} AND user_id IS NOT NULL AND user_name = 'bob'"
    )
    (pushed_filters,) = re.findall(
        "PushedFilters: .*", get_physical_plan(filtered_actions)
    )
    assert (
        "EqualTo(TYPE_ID,2)" in pushed_filters
        and "IsNotNull(USER_ID)" in pushed_filters
    )
    assert "bob" not in pushed_filters
    assert collect_sorted_rows(filtered_actions, "type_id") == [(1,), (2,)]


def test_reads_subquery_as_table_and_casts_number_to_boolean(spark, create_database):
    url = create_database(
        htr=[
            {"created": "2024-01-05", "nr_of_words": word_count}
            for word_count in (0, 1)
        ]
    )
    users_subquery = """(SELECT htr_id AS user_id, CAST('ann' AS VARCHAR(9)) AS user_name, created,
        nr_of_words AS is_active FROM htr) directory"""
    users = read_table(
        spark, Database(url, table_names={"users": users_subquery}), "users"
    )
    assert collect_sorted_rows(users, "user_id", "is_active") == [(1, False), (2, True)]


def test_loads_actions_incrementally_from_database(spark, create_database, store):
    actions = [{"user_id": day, "loaded_at": f"2024-01-0{day}"} for day in (1, 2, 2, 3)]
    database = Database(create_database(actions=actions))
    result = actions_incremental_load(spark, database, store.folder, [date(2024, 1, 2)])
    assert collect_sorted_rows(result, "n_rows", "n_runs") == [(4, 2)]


def test_jdbc_partitions_are_coalesced_to_max_connections(spark, create_database):
    url = create_database(htr=[{}] * 60)
    models = read_table(spark, Database(url, pieces=6, max_connections=2), "htr")
    assert "numPartitions=6" in get_physical_plan(models)
    assert models.rdd.getNumPartitions() == 2
    assert collect_sorted_rows(models, "htr_id") == [(n,) for n in range(1, 61)]


def test_incompatible_column_type_raises_schema_mismatch(spark, create_database):
    url = create_database(types={**SQL_TYPES, TIMESTAMP_NTZ: "VARCHAR(30)"}, images=[])
    with pytest.raises(SchemaMismatchError, match="created is string"):
        read_table(spark, Database(url), "images")


def test_repr_does_not_expose_password():
    # These are dummy credentials.
    database = Database(
        "jdbc:x://host?password=hunter2", properties={"password": "hunter2"}
    )
    assert "hunter2" not in repr(database)
