"""What the queries return, stated again in DuckDB SQL so that tests can compare the two.

Each file is one SELECT over the input tables. It may use the result of another file by naming it
in a leading "-- uses:" comment, and have those files read one table in place of another by a
"-- reads:" comment.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_READS_PATTERN = re.compile(r"^-- reads: (\w+) as (\w+)$", re.MULTILINE)


def names() -> list[str]:
    """The names of all statements."""
    found = (entry.name for entry in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in found if name.endswith(".sql"))


def load_statement(name: str) -> str:
    """A statement together with those it builds on, ready to run."""
    texts: dict[str, str] = {}
    order: TopologicalSorter = TopologicalSorter()
    pending = [name]
    while pending:
        current = pending.pop()
        texts[current] = (
            files(__name__).joinpath(f"{current}.sql").read_text(encoding="utf-8")
        )
        used = [
            other
            for line in _USES_PATTERN.findall(texts[current])
            for other in line.split(", ")
        ]
        order.add(current, *used)
        pending.extend(other for other in used if other not in texts)
    parts = ",\n".join(f"{part} AS (\n{texts[part]})" for part in order.static_order())
    swaps = "".join(
        f"{alias} AS (FROM {table}),\n"
        for table, alias in _READS_PATTERN.findall(texts[name])
    )
    return f"WITH {swaps}{parts}\nSELECT * FROM {name}"
