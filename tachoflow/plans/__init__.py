"""Built-in jobs. Each takes a SparkSession and the directory of the stored tables, and returns a DataFrame.

Jobs that write tables also take a `work_dir`. Rerunning with the same `work_dir` resumes from its
checkpoints or overwrites its output. If omitted, the job starts from scratch in a new directory under
`spark.checkpoint.dir`.

Where a job's result can be expressed in SQL, a `<job>.sql` file next to its module holds a DuckDB reference
query, which expects the stored tables as views and UTC as the time zone. The tests compare each job to its query.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all public functions in this package whose first parameters are `spark, data_dir`, keyed by name."""
    modules = [
        importlib.import_module(info.name)
        for info in pkgutil.walk_packages(__path__, f"{__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_reference_sql(job: Job) -> str | None:
    """Return the job's DuckDB reference query, or None if it has none."""
    sql_file = (
        resources.files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
