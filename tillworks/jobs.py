"""Job discovery.

A job is a public function in one of the job packages that requires only ``(spark, source)`` and
returns a DataFrame. Any such function is automatically available from the CLI.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillworks import learning, plans, quality, reports, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    jobs = {}
    for package in (plans, quality, reports, streaming, learning):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if (
                    function.__module__ == module_info.name
                    and not name.startswith("_")
                    and _is_job(function)
                ):
                    jobs[name] = function
    return jobs


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "source"]
