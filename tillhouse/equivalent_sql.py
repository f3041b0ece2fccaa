"""Reference implementations of the jobs, written as plain DuckDB SQL over the input tables.

Each query is named after its job and stored in the `sql` directory of the job's package. The queries are not tuned
for scale and share no code with the jobs, so tests can compare the two independently. A `{{name}}` placeholder
expands to the named query as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_equivalent_sql(name: str) -> bool:
    return name in _SQL_FILES


def equivalent_sql(name: str) -> str:
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{equivalent_sql(match[1])})", template
    )
