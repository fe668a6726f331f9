"""The jobs' results, stated a second time in plain DuckDB SQL.

Each package keeps these statements in its ``sql`` folder. They are written for clarity, with none of the care for
scale that the jobs take, and the tests compare the jobs with them. A line ``-- uses: a, b`` names the statements
that a statement builds on.
"""

import re
from pathlib import Path

SQL_FILES_BY_NAME = {
    path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")
}


def inline_dependencies(statement: str) -> str:
    """Put everything that a statement builds on in front of it, so that it reads only the input tables."""
    parts: dict[str, str] = {}

    def add_used(text: str) -> None:
        for names in re.findall(r"^-- uses: (.+)$", text, re.MULTILINE):
            for name in names.split(", "):
                used = SQL_FILES_BY_NAME[name].read_text(encoding="utf-8")
                add_used(used)
                parts.setdefault(name, used)

    add_used(statement)
    if not parts:
        return statement
    tables = ",\n".join(f"{name} as (\n{text})" for name, text in parts.items())
    return f"with {tables}\nselect * from (\n{statement})"


def get_sql_definition(name: str) -> str:
    """The self-contained SQL of the result with this name."""
    return inline_dependencies(SQL_FILES_BY_NAME[name].read_text(encoding="utf-8"))
