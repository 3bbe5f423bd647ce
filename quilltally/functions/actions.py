"""Deduplication key and SQL predicates for the ``actions`` table."""

from quilltally import codes

# Deduplication key: rows matching on these columns are one action, regardless of delivery time.
ACTION_KEY = ("user_id", "user_name", "type_id", "time")

IS_LOGIN = f"type_id = {codes.LOGIN}"
IS_SAVE = f"type_id = {codes.SAVE}"

# Logins that can be attributed to an account and a date
IS_KNOWN_LOGIN = f"{IS_LOGIN} AND user_id IS NOT NULL AND time IS NOT NULL"

# Actions included in the report
IS_REPORTED = f"({IS_LOGIN} OR {IS_SAVE})"
