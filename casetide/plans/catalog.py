"""Job discovery by name for the CLI and schedulers."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from casetide import plans


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the modules of each ``plans`` subpackage, by name."""
    jobs = {}
    for package in iter_modules(plans.__path__, f"{plans.__name__}."):
        if not package.ispkg:
            continue
        for module in iter_modules(
            import_module(package.name).__path__, f"{package.name}."
        ):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if function.__module__ == module.name and not name.startswith("_"):
                    jobs[name] = function
    return jobs
