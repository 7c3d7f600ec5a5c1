"""Reference implementations of the queries in plain DuckDB SQL over the same tables.

These statements are an independent check: they share no code with the Spark jobs and are not
designed to scale. ``sql/NAME.sql`` defines the query ``NAME`` and may select from any other
statement by name, including those in ``sql/shared``. ``$name`` is substituted from ``FRAGMENTS``.
"""

import re
from functools import cache
from importlib import resources
from string import Template

_TEXT_COLUMNS = "COLUMNS(['manufacturer', 'model', 'trans', 'drv', 'fl', 'class'])"
_NUMBER_COLUMNS = "COLUMNS(['displ', 'year', 'cyl', 'cty', 'hwy'])"

# Tokens treated as null, and regexes for surrounding whitespace and numeric literals.
_NULL_TOKENS = """(
    '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""
_TRIM_PATTERN = r"'^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$'"
_NUMBER_PATTERN = (
    r"'^[\t-\r ]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\t-\r ]*$'"
)

FRAGMENTS = {
    "texts": _TEXT_COLUMNS,
    "numbers": _NUMBER_COLUMNS,
    "null_tokens": _NULL_TOKENS,
    "padding": _TRIM_PATTERN,
    "numeral": _NUMBER_PATTERN,
    "parsed_cells": f"""
        if({_TEXT_COLUMNS} IN {_NULL_TOKENS}, NULL, regexp_replace({_TEXT_COLUMNS}, {_TRIM_PATTERN}, '', 'g')),
        try_cast(regexp_extract({_NUMBER_COLUMNS}, {_NUMBER_PATTERN}, 1) AS DOUBLE),
        len(list_filter([manufacturer, model, displ, year, cyl, trans, drv, cty, hwy, fl, class],
                        lambda cell: cell IS NULL OR cell IN {_NULL_TOKENS})) AS null_cells""",
    # Detect NaN as a string: comparisons may be evaluated from Parquet statistics, which omit NaN.
    "typed_cells": f"""
        regexp_replace({_TEXT_COLUMNS}, {_TRIM_PATTERN}, '', 'g'),
        try_cast(nullif({_NUMBER_COLUMNS}::VARCHAR, 'nan') AS DOUBLE)""",
    "in_range": """
        coalesce(displ BETWEEN 0.5 AND 10 AND year BETWEEN 1980 AND 2030 AND cyl BETWEEN 2 AND 16
                 AND cty BETWEEN 5 AND 100 AND hwy BETWEEN 5 AND 100, false)""",
    "clean_columns": """
        manufacturer, model, displ, trunc(year)::INTEGER AS year, trunc(cyl)::INTEGER AS cyl,
        trans, drv, cty, hwy, fl, class,
        1 / (0.55e0 / cty + 0.45e0 / hwy) AS combined_mpg,
        100 * (0.55e0 / cty + 0.45e0 / hwy) AS fuel_intensity_gal_per_100mi,
        CASE WHEN combined_mpg <= 18 THEN 'Low' WHEN combined_mpg <= 23 THEN 'Moderate'
             WHEN combined_mpg <= 28 THEN 'Efficient' ELSE 'High' END AS efficiency_band""",
}


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    return sorted(_read_sql_files("sql"))


def build_statement(name: str) -> str:
    """Build the SQL statement for a query, including its dependencies as CTEs."""
    templates = _read_sql_files("sql") | _read_sql_files("sql/shared")
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", templates[relation]):
            if dependency in templates and dependency not in ctes:
                add_cte(dependency)
        body = Template(templates[relation]).safe_substitute(FRAGMENTS)
        ctes[relation] = f"{relation} AS (\n{body})"

    add_cte(name)
    return f"WITH {', '.join(ctes.values())}\nSELECT * FROM {name}"


@cache
def _read_sql_files(folder: str) -> dict[str, str]:
    files = resources.files(__package__).joinpath(folder).iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
        if file.name.endswith(".sql")
    }
