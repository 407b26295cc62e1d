"""Registry of jobs and their reference SQL definitions."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from swapmeet.plans import (
    history,
    learning,
    mail,
    market,
    matching,
    services,
    store,
    topics,
)

Job = Callable[..., DataFrame]

JOB_MODULES = [services, store, topics, history, matching, market, mail, learning]


def get_jobs() -> dict[str, Job]:
    return {
        name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
    }


def load_sql_definition(job: Job) -> str | None:
    """Load the job's reference DuckDB SQL, which reads views named after the tables. Return None if it has none."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return (
        prepend_common_ctes(sql_path.read_text("utf-8")) if sql_path.exists() else None
    )


def prepend_common_ctes(statement: str) -> str:
    """Prepend the CTEs in ``common_relations.sql``, merging them with the statement's own ``WITH`` clause, if any."""
    common_ctes = Path(__file__).with_name("common_relations.sql").read_text("utf-8")
    return common_ctes + (
        f",{statement.removeprefix('WITH')}"
        if statement.startswith("WITH")
        else statement
    )
