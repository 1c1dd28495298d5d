"""SQL fragments shared by the reference SQL of the jobs (DuckDB dialect).

The jobs themselves run on Spark; these texts state the same results in plain
SQL over the landed tables, so that tests can compare the two.
"""

from __future__ import annotations

from murmur.functions.dates import MONTHS, WEEKDAYS
from murmur.functions.stopwords import sql_list

WS_CLASS = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"
NOT_LETTER_OR_WS = r"[^a-z\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"
STOP_LIST = sql_list()


def clean(expr: str) -> str:
    """Cleaned comment text of ``expr``."""
    return f"array_to_string({tokens(expr)}, ' ')"


def tokens(expr: str) -> str:
    """The scorer's token list of ``expr``."""
    untagged = f"regexp_replace(lower({expr}), '[@#][\\p{{L}}\\p{{N}}_]+', '', 'g')"
    letters = f"regexp_replace({untagged}, '{NOT_LETTER_OR_WS}', '', 'g')"
    return (f"list_filter(regexp_extract_all({letters}, '[a-z]+'), "
            f"lambda w: NOT list_contains({STOP_LIST}, w))")


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def parse_time(expr: str) -> str:
    """A date text in an accepted format as a UTC timestamp, else NULL."""
    weekdays = "|".join(WEEKDAYS)
    months = "|".join(MONTHS)
    canonical = "\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}"
    iso = "\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?Z"
    long_form = f"({weekdays}) \\d{{1,2}} ({months}) \\d{{4}} - \\d{{2}}:\\d{{2}}"
    return (
        f"(CASE WHEN regexp_full_match({expr}, '{canonical}') "
        f"THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({expr}, '{iso}') "
        f"THEN try_strptime({expr}, ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%fZ']) "
        f"WHEN regexp_full_match({expr}, '{long_form}') "
        f"THEN try_strptime(regexp_replace({expr}, '^[A-Za-z]+ ', ''), '%d %B %Y - %H:%M') END)"
    )


def utc(expr: str) -> str:
    """A stored TIMESTAMPTZ as a plain UTC timestamp."""
    return f"timezone('UTC', {expr})"


def iso_time(expr: str) -> str:
    """``yyyy-MM-ddTHH:mm:ss[.f]Z`` as a UTC timestamp, else NULL."""
    return (f"(CASE WHEN regexp_full_match({expr}, "
            f"'\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?Z') "
            f"THEN try_strptime({expr}, ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%fZ']) END)")
