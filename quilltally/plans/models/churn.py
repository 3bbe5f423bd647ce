"""Predict which monthly active users will churn in the following month."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from quilltally import defaults
from quilltally.functions.actions import IS_LOGIN
from quilltally.functions.expressions import literal, aliased_columns, value_if, total
from quilltally.functions.times import to_time_slot
from quilltally.operators.windows import explode_periods
from quilltally.periods import MAX_DAYS, MONTHLY, Period
from quilltally.plans.models.fitting import build_risk_estimator, add_smoothing_examples
from quilltally.sources.scratch import materialise
from quilltally.sources.tables import Source, open_tables

TRAINING_LAGS = (30, 45, 60)
# Half-life of the exponential decay applied to logins across a user's full history.
HALF_LIFE_DAYS = 30

_MONTH_SLOTS = 2 * MONTHLY
_DECAY_WEIGHT = f"pow(2, (slot - last_slot) / {2 * HALF_LIFE_DAYS})"


def _in_last_days(days: int, expression: str) -> str:
    return value_if(f"slot BETWEEN last_slot - {2 * days} AND last_slot", expression)


_FEATURES = {
    "days_since_login": f"min({_in_last_days(MONTHLY, value_if('logins > 0', 'last_slot - slot'))}) / 2",
    "login_days_in_week": total(_in_last_days(7, "sign(logins)")),
    "login_days_in_month": total(_in_last_days(MONTHLY, "sign(logins)")),
    "login_days_in_history": total(
        value_if("slot <= last_slot", f"sign(logins) * {_DECAY_WEIGHT}")
    ),
    "actions_in_month": total(_in_last_days(MONTHLY, "actions")),
}


def build_churn_features(
    actions: DataFrame, users: DataFrame, months: list[Period]
) -> DataFrame:
    """Build features and a ``churned`` label per month (``as_of``) and user who logged in then.

    Features use only data up to the end of the month, and the label uses only data after it.
    """
    activity = (
        actions.filter("user_id IS NOT NULL")
        .groupBy("user_id", *aliased_columns(slot=to_time_slot("time")))
        .agg(*aliased_columns(actions="count(*)", logins=f"count_if({IS_LOGIN})"))
    )
    in_next_month = f"slot > last_slot AND slot <= last_slot + {_MONTH_SLOTS}"
    return (
        explode_periods(activity, months)
        .groupBy("as_of", "last_slot", "user_id")
        .agg(
            *aliased_columns(
                churned=f"{total(value_if(in_next_month, 'logins'))} = 0",
                **{
                    name: f"log1p({expression})"
                    for name, expression in _FEATURES.items()
                },
            )
        )
        .filter("login_days_in_month > 0")
        .join(users.select("user_id", "created"), "user_id", "left")
        .selectExpr(
            "* EXCEPT (created, last_slot)",
            "log1p(greatest(datediff(as_of, date(created)), 0)) AS account_age",
            "double(created IS NULL) AS age_unknown",
        )
    )


def predict_churn_risk(
    actions: DataFrame,
    users: DataFrame,
    cutoff: date,
    training_lags: Sequence[int] = TRAINING_LAGS,
) -> DataFrame:
    """Predict next-month churn ``risk`` for each user active in the month ending at ``cutoff``."""
    if any(lag < MONTHLY for lag in training_lags):
        raise ValueError(
            f"an outcome is known only after {MONTHLY} days, got {training_lags}"
        )
    months = [
        Period(cutoff - timedelta(days=lag), MONTHLY) for lag in (0, *training_lags)
    ]
    user_features = materialise(build_churn_features(actions, users, months))
    feature_columns = [*_FEATURES, "account_age", "age_unknown"]
    training_data = user_features.filter(f"as_of < {literal(cutoff)}").selectExpr(
        *feature_columns, "double(churned) AS label"
    )
    assembler = VectorAssembler(inputCols=feature_columns, outputCol="features")
    model = Pipeline(stages=[assembler, build_risk_estimator()]).fit(
        add_smoothing_examples(training_data, "0D", "1D").fillna(0)
    )
    predictions = model.transform(user_features.filter(f"as_of = {literal(cutoff)}"))
    return predictions.select("user_id", "churned", "risk")


def user_churn_model(
    spark: SparkSession,
    source: Source,
    cutoff: date = defaults.CHURN_CUTOFF,
    training_lags: Sequence[int] = TRAINING_LAGS,
) -> DataFrame:
    """Predict which users active in the month before a cutoff will not log in the following month.

    The training set consists of the active users of the months ending ``training_lags`` days
    before the cutoff. Each example's features are computed from all of the user's earlier actions.
    """
    tables = open_tables(spark, source, "actions", "users")
    input_period = Period(cutoff + timedelta(days=MONTHLY), MAX_DAYS)
    return predict_churn_risk(
        tables.read("actions", input_period),
        tables.read("users"),
        cutoff,
        training_lags,
    )
