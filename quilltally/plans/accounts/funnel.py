"""Onboarding funnel: login, upload, handwriting recognition and export, in that order.

Jobs are linked to user names, which any number of accounts may share, so joining accounts to jobs
would fan out. The funnel is instead evaluated backward, once per name: a step's *deadline* is the
latest login time from which that step can still be reached. An account reaches the step if its
first login is at or before that deadline.
"""

from pyspark.sql import DataFrame, SparkSession

from quilltally.functions.actions import IS_KNOWN_LOGIN
from quilltally.functions.expressions import aliased_columns, value_if
from quilltally.functions.jobs import IS_EXPORT, IS_HTR, IS_UPLOAD
from quilltally.functions.times import trunc_to_month
from quilltally.operators.frames import sum_by_key
from quilltally.operators.joins import lookup_join
from quilltally.sources.tables import Source, read_tables


def _max_started_if(condition: str) -> str:
    return f"max({value_if(condition, 'started')})"


def get_funnel_deadlines(jobs: DataFrame) -> DataFrame:
    """Return the ``upload_by``, ``recognise_by`` and ``export_by`` deadlines per ``user_name``."""
    funnel_jobs = jobs.filter(
        f"userid IS NOT NULL AND ({IS_UPLOAD} OR {IS_HTR} OR {IS_EXPORT})"
    )
    exports = (
        funnel_jobs.filter(IS_EXPORT)
        .groupBy("userid")
        .agg(*aliased_columns(last_export="max(started)"))
    )
    recognitions = (
        lookup_join(
            funnel_jobs.filter(IS_HTR), exports, "userid", "left", spread_by="jobid"
        )
        .groupBy("userid")
        .agg(
            *aliased_columns(
                last_htr="max(started)",
                last_exported_htr=_max_started_if("started <= last_export"),
            )
        )
    )
    return (
        lookup_join(
            funnel_jobs.filter(IS_UPLOAD),
            recognitions,
            "userid",
            "left",
            spread_by="jobid",
        )
        .groupBy(*aliased_columns(user_name="userid"))
        .agg(
            *aliased_columns(
                upload_by="max(started)",
                recognise_by=_max_started_if("started <= last_htr"),
                export_by=_max_started_if("started <= last_exported_htr"),
            )
        )
    )


def build_registration_funnel(
    users: DataFrame, actions: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Count the accounts that reached each funnel step, by signup month."""
    accounts = users.filter("created IS NOT NULL")
    logins = actions.filter(IS_KNOWN_LOGIN).select("user_id", "time")
    first_logins = (
        lookup_join(
            logins.distinct(), accounts, "user_id", spread_by="time", keys_like=logins
        )
        .filter("time >= created")
        .groupBy("user_id", "user_name", "created")
        .agg(*aliased_columns(first_login="min(time)"))
    )
    deadlines = get_funnel_deadlines(jobs)
    logins_with_deadlines = lookup_join(
        first_logins,
        deadlines,
        "user_name",
        "left",
        spread_by="user_id",
        keys_like=users,
    )
    signup_month = aliased_columns(signup_month=trunc_to_month("created"))
    return sum_by_key(
        ["signup_month"],
        accounts.select(*signup_month, *aliased_columns(registered="1")),
        logins_with_deadlines.select(
            *signup_month,
            *aliased_columns(
                logged_in="1",
                uploaded="int(first_login <= upload_by)",
                recognised="int(first_login <= recognise_by)",
                exported="int(first_login <= export_by)",
            ),
        ),
    )


def onboarding_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Track new accounts from registration through login, upload and recognition to export."""
    return build_registration_funnel(
        *read_tables(spark, source, "users", "actions", "jobs")
    )
