"""Operators that enrich jobs with details of the submitting client."""

from pyspark.sql import DataFrame

from quilltally.functions.clients import IS_MOBILE, PLATFORM, UNKNOWN_PLATFORM
from quilltally.operators.joins import lookup_join

_SESSION_KEY = "session_history_id"


def with_mobile_flag(jobs: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add a ``mobile`` flag for jobs from the mobile client. False if no session matches."""
    mobile_sessions = sessions.filter(IS_MOBILE).selectExpr(
        _SESSION_KEY, "true AS mobile"
    )
    joined = lookup_join(jobs, mobile_sessions, _SESSION_KEY, "left", spread_by="jobid")
    return joined.selectExpr("* EXCEPT (mobile)", "coalesce(mobile, false) AS mobile")


def with_platform(jobs: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add the client ``platform`` that the job came from."""
    platforms = sessions.selectExpr(_SESSION_KEY, f"{PLATFORM} AS platform")
    joined = lookup_join(jobs, platforms, _SESSION_KEY, "left", spread_by="jobid")
    return joined.selectExpr(
        "* EXCEPT (platform)", f"coalesce(platform, {UNKNOWN_PLATFORM}) AS platform"
    )
