"""Plain DuckDB statements of what the named jobs return, which the tests compare them with.

Each file is one SELECT over the input tables and over other files, by name. They are written for
clarity, with whole-group windows and self-joins that the jobs themselves avoid.
"""

import re
from importlib.resources import files

_CLOCK = r"[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?"
_OFFSET = r"[+-]\d\d:\d\d"

# Shorthands, used in the files as @name(column). The column takes the place of #.
MACROS = {
    "present": "CASE WHEN NOT isnan(#) THEN # END",
    "trimmed": r"regexp_replace(#, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')",
    "folded": "lower(@trimmed(#))",
    "number": r"""CASE WHEN regexp_full_match(@trimmed(#), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast(@trimmed(#) AS DOUBLE)) THEN try_cast(@trimmed(#) AS DOUBLE) END""",
    "wall_clock": rf"""CASE WHEN regexp_full_match(@trimmed(#), '\d\d\d\d-\d\d-\d\d({_CLOCK}(Z|{_OFFSET})?)?')
        THEN try_cast(regexp_replace(@trimmed(#), '(Z|{_OFFSET})$', '') AS TIMESTAMP) END""",
    "instant": rf"""timezone('UTC', @wall_clock(#) - coalesce(
        try_cast(ltrim(nullif(regexp_extract(@trimmed(#), '{_OFFSET}$'), ''), '+') AS INTERVAL), INTERVAL 0 HOUR))""",
    "valid": "(# <= -100 OR # >= 100)",
    "comparable": "CASE WHEN # = -100 THEN 100 WHEN @valid(#) THEN # END",
    "implied": "CASE WHEN # >= 100 THEN 100 / (#::DOUBLE + 100) WHEN # <= -100 THEN #::DOUBLE / (#::DOUBLE - 100) END",
}


def statement_names() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """The runnable statement for one file."""
    return expand_sql(_read_sql_file(name))


def expand_sql(select: str) -> str:
    """``select`` with the shorthands expanded and the files that it reads defined before it."""
    known = set(statement_names())
    used: dict[str, str] = {}

    def define_inputs(text: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN|UNPIVOT) (\w+)", text):
            if name in known and name not in used:
                define_inputs(_read_sql_file(name))
                used[name] = f"{name} AS (\n{_read_sql_file(name)})"

    define_inputs(select)
    text = (
        f"WITH {', '.join(used.values())}\nSELECT * FROM (\n{select})"
        if used
        else select
    )
    while shorthand := re.search(r"@(\w+)\(([\w.]+)\)", text):
        text = text.replace(
            shorthand[0], MACROS[shorthand[1]].replace("#", shorthand[2])
        )
    return text


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
