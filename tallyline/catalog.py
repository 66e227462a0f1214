"""Registry of jobs by name, and the reference SQL for their expected results."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from tallyline.plans.audit import jobs as audit
from tallyline.plans.billing import jobs as billing
from tallyline.plans.finance import jobs as finance
from tallyline.plans.learning import jobs as learning
from tallyline.plans.quality import jobs as quality
from tallyline.plans.screening import jobs as screening
from tallyline.plans.sketches import jobs as sketches
from tallyline.plans.upkeep import jobs as upkeep
from tallyline.streaming import jobs as streaming

TOPICS = (
    billing,
    upkeep,
    quality,
    audit,
    finance,
    screening,
    sketches,
    learning,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in TOPICS
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}

SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def expected_sql(name: str) -> str:
    """Return the DuckDB SQL for a job's expected result with default parameters.

    The query reads views named after the input tables. In a ``.sql`` file, the placeholder
    ``{{other}}`` expands to the query in ``other.sql``.
    """
    template = SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{expected_sql(match[1])})", template
    )
