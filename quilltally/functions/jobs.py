"""SQL predicates and metrics for the ``jobs`` table.

Job *counts* use ``type`` or ``module_name`` and include every state, while *runtimes* use
``job_impl`` and include only finished jobs. These three columns can be inconsistent, so the two
classifications are defined separately.
"""

from quilltally import codes
from quilltally.functions.expressions import literal, is_in, total, map_values

IS_FINISHED = f"state = {literal(codes.FINISHED)}"
IS_FAILED = f"state = {literal(codes.FAILED)}"
IS_OPEN = is_in("state", (codes.WAITING, codes.RUNNING))

IS_UPLOAD = f"type = {literal(codes.CREATE_DOCUMENT)}"
IS_DUPLICATION = f"type = {literal(codes.DUPLICATE_DOCUMENT)}"
IS_EXPORT = f"type = {literal(codes.EXPORT_DOCUMENT)}"
IS_DELETION = f"type = {literal(codes.DELETE_DOCUMENT)}"
IS_LAYOUT = is_in("module_name", codes.LAYOUT_MODULES)
IS_HTR = is_in("module_name", codes.HTR_MODULES)
IS_SEARCH = is_in("module_name", codes.KEYWORD_MODULES)

# Job categories counted in the report. A job can match both a type and a module.
JOB_TYPE_CONDITIONS = {
    "documents_created": IS_UPLOAD,
    "documents_duplicated": IS_DUPLICATION,
    "documents_exported": IS_EXPORT,
    "documents_deleted": IS_DELETION,
    "layout_jobs": IS_LAYOUT,
    "htr_jobs": IS_HTR,
    "keyword_searches": IS_SEARCH,
}
# Per-row indicators for the report's job counts, and the aggregates that sum them
JOB_FLAGS = {
    "jobs_started": "1",
    **{name: f"int({condition})" for name, condition in JOB_TYPE_CONDITIONS.items()},
}
JOB_COUNTS = {name: total(flag) for name, flag in JOB_FLAGS.items()}

_ENGINE_BY_IMPL = {
    impl: engine for engine, impls in codes.ENGINES.items() for impl in impls
}
ENGINE = map_values("job_impl", _ENGINE_BY_IMPL)
# Equivalent to "ENGINE IS NOT NULL", but supports predicate pushdown
HAS_ENGINE = is_in("job_impl", _ENGINE_BY_IMPL)
IS_TIMED = f"{IS_FINISHED} AND {HAS_ENGINE}"

# Null if either timestamp is missing. Such jobs add no runtime but still count toward work volume.
DURATION_MS = "(endtime - starttime)"
