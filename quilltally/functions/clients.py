"""SQL expressions that classify a session's client by its user agent."""

from quilltally import codes
from quilltally.functions.expressions import literal


def _user_agent_contains(*markers: str) -> str:
    return " OR ".join(f"contains(useragent, {literal(marker)})" for marker in markers)


IS_MOBILE = _user_agent_contains(codes.MOBILE_MARKER)

UNKNOWN_PLATFORM = literal("unknown")
_PLATFORM_WHEN_CLAUSES = " ".join(
    f"WHEN {_user_agent_contains(*markers)} THEN {literal(platform)}"
    for platform, markers in codes.PLATFORM_MARKERS.items()
)
PLATFORM = f"""CASE
    WHEN useragent IS NULL THEN {UNKNOWN_PLATFORM}
    {_PLATFORM_WHEN_CLAUSES}
    ELSE 'other'
END"""
