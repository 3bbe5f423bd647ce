"""Models that predict job runtime and failure from features available when a job starts.

Both models are Spark ML pipelines that take raw job rows, so a saved model can score new jobs
without separate preprocessing.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    CountVectorizerModel,
    HashingTF,
    Interaction,
    SQLTransformer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quilltally import defaults
from quilltally.functions.expressions import aliased_columns
from quilltally.functions.jobs import DURATION_MS, IS_FAILED, IS_FINISHED
from quilltally.functions.page_ranges import parse_page_ranges
from quilltally.functions.times import MINUTE_MS, midnight_literal
from quilltally.operators.clients import with_platform
from quilltally.plans.models.fitting import add_smoothing_examples
from quilltally.sources.models import save_model
from quilltally.sources.scratch import materialise
from quilltally.sources.store import ParquetStore, StoreFolder
from quilltally.sources.tables import Source, read_table, read_tables

RUNTIME_MODEL = "job_runtime"
FAILURE_MODEL = "job_failure"

# Maximum vocabulary size. Above it, codes are hashed into this many buckets so none is dropped.
MAX_CODE_FLAGS = 1 << 18
# Feature limit for the single-pass normal equation solver. Larger models use iterative L-BFGS.
_MAX_NORMAL_SOLVER_FEATURES = 1024
# exp() overflows slightly above this value.
_MAX_LOG_VALUE = 700

# Every job has the code 'any'. Codes are trimmed and lowercased so variants map to one feature.
_JOB_CODES = "'any', 'impl:' || lower(trim(job_impl)), 'type:' || lower(trim(type))"
_SIZE_FEATURES = {
    "size_unknown": "IF(total_work > 0, 0D, 1D)",
    "log_pages": "ln(greatest(total_work, 1))",
}


def _build_code_encoders(examples: DataFrame) -> tuple[list[Transformer], int]:
    """Return the stages that encode the categorical codes, and the size of the encoded vector."""
    distinct_codes = examples.selectExpr("explode(codes) AS code").distinct()
    vocabulary = [
        row.code for row in distinct_codes.orderBy("code").take(MAX_CODE_FLAGS + 1)
    ]
    if len(vocabulary) > MAX_CODE_FLAGS:
        hasher = HashingTF(
            inputCol="codes", outputCol="hashed", numFeatures=MAX_CODE_FLAGS
        )
        # VectorAssembler adds the feature names that Interaction requires.
        return [
            hasher,
            VectorAssembler(inputCols=["hashed"], outputCol="flags"),
        ], MAX_CODE_FLAGS
    return [CountVectorizerModel.from_vocabulary(vocabulary, "codes", "flags")], len(
        vocabulary
    )


def _fit_pipeline(
    examples: DataFrame,
    codes_sql: str,
    numeric_features: Mapping[str, str],
    stages: Callable[[int], list[Estimator | Transformer]],
    classes: Sequence[str] = (),
) -> PipelineModel:
    """Fit a pipeline that builds the ``flags`` and ``numbers`` vectors and applies ``stages``.

    ``stages`` is called with the size of ``flags``. Jobs with identical features and ``classes``
    are aggregated into one example with their mean ``label`` and their count as ``weight``. This
    gives the same fit without the solver scanning individual jobs.
    """
    numeric_sql = ", ".join(
        f"{expression} AS {name}" for name, expression in numeric_features.items()
    )
    feature_transformer = SQLTransformer(
        statement=f"SELECT *, array_compact(array({codes_sql})) AS codes, {numeric_sql} FROM __THIS__"
    )
    weighted_examples = materialise(
        feature_transformer.transform(examples)
        .groupBy("codes", *numeric_features, *map(expr, classes))
        .agg(*aliased_columns(label="avg(label)", weight="count(*)"))
    )
    encoders, num_flags = _build_code_encoders(weighted_examples)
    vector_stages = [
        *encoders,
        VectorAssembler(inputCols=list(numeric_features), outputCol="numbers"),
    ]
    model = Pipeline(stages=[*vector_stages, *stages(num_flags)]).fit(weighted_examples)
    return PipelineModel([feature_transformer, *model.stages])


def fit_runtime_model(jobs: DataFrame) -> PipelineModel:
    """Fit a linear regression on log duration. All ``jobs`` must have a positive duration.

    Runtime is a start-up cost plus a per-page cost, which is nonlinear on a log-log scale. Each
    code therefore gets its own piecewise linear fit, with knots at fixed page counts.
    """
    hinge_features = {
        f"beyond_{pages}": f"ln(greatest(total_work / {pages}, 1))"
        for pages in (3, 12, 50)
    }
    numeric_features = {"base": "1D", **_SIZE_FEATURES, **hinge_features}

    def build_stages(num_flags: int) -> list[Estimator | Transformer]:
        regression = LinearRegression(
            predictionCol="log_ms", weightCol="weight", regParam=0.01
        )
        return [
            Interaction(inputCols=["flags", "numbers"], outputCol="features"),
            regression.setSolver(
                "l-bfgs"
                if num_flags * len(numeric_features) > _MAX_NORMAL_SOLVER_FEATURES
                else "normal"
            ),
        ]

    examples = jobs.selectExpr("*", f"ln({DURATION_MS}) AS label")
    return _fit_pipeline(
        add_smoothing_examples(examples, f"ln({MINUTE_MS})"),
        _JOB_CODES,
        numeric_features,
        build_stages,
    )


def predict_runtime(model: PipelineModel, jobs: DataFrame) -> DataFrame:
    """Add ``predicted_ms`` to ``jobs``."""
    prediction_expr = f"greatest(exp(least(log_ms, {_MAX_LOG_VALUE})), 1)"
    return model.transform(jobs).selectExpr(
        *jobs.columns, f"{prediction_expr} AS predicted_ms"
    )


def fit_failure_model(jobs: DataFrame) -> PipelineModel:
    """Fit a failure classifier. All ``jobs`` must have ended and include the client ``platform``."""
    has_invalid_range = f"size({parse_page_ranges('pages')}) < size(split(pages, ','))"
    examples = jobs.selectExpr("*", f"double({IS_FAILED}) AS label")
    return _fit_pipeline(
        add_smoothing_examples(examples, "0D", "1D"),
        f"{_JOB_CODES}, 'platform:' || platform",
        {**_SIZE_FEATURES, "bad_selection": f"IF({has_invalid_range}, 1D, 0D)"},
        lambda _num_flags: [
            VectorAssembler(inputCols=["flags", "numbers"], outputCol="features"),
            LogisticRegression(weightCol="weight", regParam=0.003, tol=1e-4),
        ],
        classes=["label AS outcome"],
    )


def predict_failure(model: PipelineModel, jobs: DataFrame) -> DataFrame:
    """Add the failure probability as ``risk``. ``jobs`` must include the client ``platform``."""
    risk = vector_to_array("probability")[1].alias("risk")
    return model.transform(jobs).select(*jobs.columns, risk)


def job_runtime_model(
    spark: SparkSession,
    source: Source,
    cutoff: date = defaults.JOB_MODEL_CUTOFF,
    store: StoreFolder = None,
) -> DataFrame:
    """Train the runtime model on jobs before a cutoff, save it, and score the later jobs."""
    timed_jobs = read_table(spark, source, "jobs").filter(
        f"{IS_FINISHED} AND endtime > starttime"
    )
    model = fit_runtime_model(
        timed_jobs.filter(f"started < {midnight_literal(cutoff)}")
    )
    save_model(ParquetStore(spark, store), RUNTIME_MODEL, model)
    return predict_runtime(
        model, timed_jobs.filter(f"started >= {midnight_literal(cutoff)}")
    ).selectExpr("jobid", f"{DURATION_MS} AS actual_ms", "predicted_ms")


def job_failure_model(
    spark: SparkSession,
    source: Source,
    cutoff: date = defaults.JOB_MODEL_CUTOFF,
    store: StoreFolder = None,
) -> DataFrame:
    """Train the failure model on jobs before a cutoff, save it, and score the later jobs."""
    jobs, sessions = read_tables(spark, source, "jobs", "session_history")
    ended_jobs = with_platform(jobs.filter(f"{IS_FINISHED} OR {IS_FAILED}"), sessions)
    model = fit_failure_model(
        ended_jobs.filter(f"started < {midnight_literal(cutoff)}")
    )
    save_model(ParquetStore(spark, store), FAILURE_MODEL, model)
    return predict_failure(
        model, ended_jobs.filter(f"started >= {midnight_literal(cutoff)}")
    ).selectExpr("jobid", f"{IS_FAILED} AS failed", "risk")
