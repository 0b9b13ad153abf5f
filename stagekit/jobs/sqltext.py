"""Small builders for the DuckDB reference SQL that states what several jobs return."""

from __future__ import annotations


# The columns of user_preferences in order.
PREFERENCE_COLUMNS = (
    "user_preference_id", "user_id", "user_preference_type_id", "preference_value", "numeric_value", "is_active",
    "created_on", "modified_on", "created_by", "modified_by", "row_version", "reminder_time",
)


def scrub_sql(expr: str) -> str:
    """Newline, tab, carriage return and vertical tab replaced by spaces."""
    return f"translate({expr}, chr(10) || chr(9) || chr(13) || chr(11), '    ')"


def cut_sql(expr: str, limit: int) -> str:
    """Longest prefix of whole characters within ``limit`` UTF-8 bytes."""
    return (
        f"case when strlen({expr}) <= {limit} then {expr} else left({expr}, "
        f"len(list_filter(range(1, {limit + 1}), lambda i: strlen(left({expr}, i)) <= {limit}))) end"
    )


def conformed_preferences_sql(table: str = "user_preferences") -> str:
    """user_preferences in staging types: scrubbed and cut text, bit as smallint, hex versions."""
    return f"""
select user_preference_id, user_id, user_preference_type_id,
       {cut_sql(scrub_sql('preference_value'), 2000)} as preference_value,
       numeric_value,
       cast(is_active as smallint) as is_active,
       created_on, modified_on,
       {cut_sql(scrub_sql('created_by'), 50)} as created_by,
       {cut_sql(scrub_sql('modified_by'), 50)} as modified_by,
       upper(hex(row_version)) as row_version,
       {cut_sql(scrub_sql('reminder_time'), 2000)} as reminder_time
from {table}"""


NIGHTLY_AUDIT_SQL = """'PREFS' as etl_source_system_cd,
       timestamp '2027-01-05 03:00:00' as etl_row_create_dts,
       timestamp '2027-01-05 03:00:00' as etl_row_update_dts,
       cast(1799118000 as bigint) as etl_run_id"""
