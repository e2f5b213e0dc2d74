"""SQL fragments shared by the ``sql`` modules.

Each of those modules holds reference implementations of its package's queries, in plain DuckDB SQL
over views named after the input tables. The statements share no logic with the Spark code, and the
tests compare the two.
"""

from collections.abc import Iterable

# String values that are treated as null.
NULL_MARKERS = """(
    '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#NA',
    '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
)"""


def round_to_cents(amount: str) -> str:
    """Build SQL that rounds a decimal to two places, half away from zero."""
    return f"round({amount}, 2)::DECIMAL(18,2)"


def ratio(numerator: str, denominator: str, scale: int = 2) -> str:
    """Build SQL for a rounded ratio, using integers because DuckDB divides decimals as doubles."""
    dividend, divisor = (
        f"(({expr})::DECIMAL(30,4) * 10000)::HUGEINT"
        for expr in (numerator, denominator)
    )
    magnitude = f"(2 * abs({dividend}) * {10**scale} + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    scaled_quotient = (
        f"(sign({dividend}) * sign({divisor}) * ({magnitude}))::DECIMAL(24,0)"
    )
    return f"({scaled_quotient} * {10**-scale:.{scale}f})::DECIMAL(18,{scale})"


def mean(expr: str, scale: int = 2) -> str:
    """Build SQL for the rounded mean of the non-null values."""
    return ratio(f"sum({expr})", f"count({expr})", scale)


def fold_case_and_accents(text: str) -> str:
    """Build SQL that lowercases text and strips its accents."""
    return f"translate(replace(lower(strip_accents({text})), 'ß', 'ss'), 'øđł', 'odl')"


def union_all(statements: Iterable[str]) -> str:
    """Combine the statements with UNION ALL."""
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)
