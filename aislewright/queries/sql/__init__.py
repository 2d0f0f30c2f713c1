"""What the queries return, stated plainly in DuckDB's SQL with no regard for scale. Tests compare the two."""

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """The statement in ``<name>.sql``, with each ``@other`` replaced by the statement of that name."""
    statement = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"@(\w+)", lambda other: f"(\n{load_sql(other[1])})", statement)
