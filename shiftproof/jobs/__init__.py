"""Built-in jobs. Each takes a session and a directory of Parquet tables and returns a DataFrame.

Jobs never modify the input directory. They write to a new warehouse under the shared directory.
If a job can be expressed in SQL, a DuckDB query with the same name is stored next to its module.
In these queries, <name.sql> includes another query from the same directory as a subquery.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of each subpackage's `queries` module, keyed by name."""
    packages = [
        module_info.name for module_info in iter_modules(__path__) if module_info.ispkg
    ]
    modules = [import_module(f"{__name__}.{package}.queries") for package in packages]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB query that computes the job's result from the same tables, if any."""
    sql_dir = Path(inspect.getfile(job)).parent
    filename = f"{job.__name__}.sql"
    return _load_sql(sql_dir, filename) if (sql_dir / filename).is_file() else None


def _load_sql(sql_dir: Path, filename: str) -> str:
    sql = (sql_dir / filename).read_text(encoding="utf-8")
    return re.sub(
        r"<(\w+\.sql)>", lambda match: f"({_load_sql(sql_dir, match[1])})", sql
    )
