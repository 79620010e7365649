"""Job discovery for the CLI."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from idlewatch import models, plans, streaming


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Map names to the job packages' functions that take ``spark`` and ``data_dir`` first."""
    jobs = {}
    for package in (plans, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            for name, function in members:
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return dict(sorted(jobs.items()))
