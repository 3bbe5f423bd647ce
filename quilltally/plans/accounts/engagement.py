"""Login-based engagement and retention metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quilltally import defaults
from quilltally.functions.actions import IS_KNOWN_LOGIN
from quilltally.functions.expressions import literal, aliased_columns, value_if
from quilltally.functions.times import trunc_to_week
from quilltally.operators.joins import lookup_join
from quilltally.operators.uploads import count_pages_by_document
from quilltally.operators.windows import (
    build_period_table,
    sum_over_windows,
    count_visits_by_slot,
)
from quilltally.periods import PERIOD_LABELS, Period, all_periods, enclosing_period
from quilltally.sources.tables import Source, read_table, read_tables


def count_active_users_by_period(
    actions: DataFrame, periods: list[Period]
) -> DataFrame:
    """Return the exact number of ``active_users`` in each period. Periods may overlap."""
    visits = count_visits_by_slot(
        actions.filter(IS_KNOWN_LOGIN), "user_id", "time", "active_users"
    )
    counts = sum_over_windows(visits, build_period_table(actions.sparkSession, periods))
    return counts.select("as_of", "days", "active_users")


def get_login_weeks(actions: DataFrame) -> DataFrame:
    """Deduplicate logins by ``user_id`` and ``week``, leaving few rows even for busy accounts."""
    logins = actions.filter(IS_KNOWN_LOGIN)
    return logins.selectExpr("user_id", f"{trunc_to_week('time')} AS week").distinct()


def compute_cohort_retention(users: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute login retention of activated accounts by signup week and weeks since signup."""
    cohort_members = users.filter("is_active AND created IS NOT NULL").selectExpr(
        "user_id", f"{trunc_to_week('created')} AS cohort_week"
    )
    cohort_sizes = cohort_members.groupBy("cohort_week").agg(
        *aliased_columns(cohort_size="count(*)")
    )
    return (
        get_login_weeks(actions)
        .join(cohort_members, "user_id")
        .filter("week >= cohort_week")
        .groupBy(
            "cohort_week",
            *aliased_columns(week_no="int(datediff(week, cohort_week) div 7)"),
        )
        .agg(*aliased_columns(retained="count(*)"))
        .join(cohort_sizes, "cohort_week")
        .selectExpr(
            "cohort_week",
            "week_no",
            "cohort_size",
            "retained",
            "retained / cohort_size AS retention",
        )
    )


def compute_growth_accounting(actions: DataFrame) -> DataFrame:
    """Count weekly active users, split into new, retained and returning, plus lapsed users."""
    previous_week = "lag(week) OVER (PARTITION BY user_id ORDER BY week)"
    active_weeks = (
        get_login_weeks(actions)
        .selectExpr("week", f"{previous_week} AS previous")
        .groupBy("week")
        .agg(
            *aliased_columns(
                active="count(*)",
                first_time="count_if(previous IS NULL)",
                retained="count_if(previous = week - 7)",
                returned="count_if(previous < week - 7)",
            )
        )
    )
    # Only one row per week remains. Explode each to fill the following inactive weeks with zeros.
    count_exprs = {name: f"IF(gap = 0, {name}, 0)" for name in active_weeks.columns[1:]}
    return (
        active_weeks.selectExpr(
            "*", "coalesce(lead(week) OVER (ORDER BY week), week + 7) AS next"
        )
        .selectExpr("*", "explode(sequence(0, datediff(next, week) - 7, 7)) AS gap")
        .select(*aliased_columns(week="week + gap", **count_exprs))
        .selectExpr("*", "lag(active, 1, 0) OVER (ORDER BY week) - retained AS lapsed")
    )


def find_dormant_accounts(
    users: DataFrame,
    actions: DataFrame,
    doc_md: DataFrame,
    doc_pages: DataFrame,
    period: Period,
) -> DataFrame:
    """Return activated accounts created before ``period`` with no login during it.

    Includes each account's last login and its document and page counts.
    """
    start = literal(period.start)
    last_logins = (
        actions.filter(f"{IS_KNOWN_LOGIN} AND time <= {literal(period.end)}")
        .groupBy("user_id")
        .agg(*aliased_columns(last_login="max(time)"))
    )
    dormant_users = (
        users.filter(f"is_active AND created < {start}")
        .join(last_logins, "user_id", "left")
        .filter(f"last_login IS NULL OR last_login < {start}")
    )
    uploader_totals = (
        doc_md.join(count_pages_by_document(doc_pages), "docid", "left")
        .groupBy(*aliased_columns(user_name="uploader"))
        .agg(*aliased_columns(n_documents="count(*)", n_pages="sum(n_pages)"))
    )
    return lookup_join(
        dormant_users,
        uploader_totals,
        "user_name",
        "left",
        spread_by="user_id",
        keys_like=users,
    ).selectExpr(
        "user_id",
        "user_name",
        "last_login",
        "coalesce(n_documents, 0) AS n_documents",
        "coalesce(n_pages, 0) AS n_pages",
    )


def rolling_active_users(
    spark: SparkSession,
    source: Source,
    first: date = defaults.FIRST_REPORT_DATE,
    last: date = defaults.LAST_REPORT_DATE,
) -> DataFrame:
    """Compute exact daily, weekly and monthly active users and the DAU/MAU ratio for each date."""
    periods = all_periods(first, last)
    actions = read_table(spark, source, "actions", enclosing_period(periods))
    pivot_exprs = {
        f"active_{days}": f"max({value_if(f'days = {days}', 'active_users')})"
        for days in PERIOD_LABELS
    }
    return (
        count_active_users_by_period(actions, periods)
        .groupBy("as_of")
        .agg(*aliased_columns(**pivot_exprs))
        .selectExpr("*", "try_divide(active_1, active_30) AS stickiness")
    )


def signup_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly login retention for each weekly signup cohort."""
    return compute_cohort_retention(*read_tables(spark, source, "users", "actions"))


def weekly_user_flow(spark: SparkSession, source: Source) -> DataFrame:
    """Break down weekly changes in active users into new, retained, returning and lapsed users."""
    return compute_growth_accounting(read_table(spark, source, "actions"))


def dormant_accounts(
    spark: SparkSession,
    source: Source,
    as_of: date = defaults.MONTH_END,
    days: int = defaults.MONTH_DAYS,
) -> DataFrame:
    """List activated accounts with no login in the period, with their document and page counts."""
    period = Period(as_of, days)
    return find_dormant_accounts(
        *read_tables(spark, source, "users", "actions", "doc_md", "doc_pages"), period
    )
