"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from gradeloom.plans import (
    analytics,
    campus,
    data_quality,
    from_files,
    gradebooks,
    imports,
    incremental,
    intake,
    modelling,
    prerelease,
    quiz,
    review,
    rosters,
)
from gradeloom.streaming import activity, grades, ingest

_MODULES = (
    *(
        rosters,
        quiz,
        prerelease,
        review,
        incremental,
        imports,
        gradebooks,
        intake,
        from_files,
    ),
    *(campus, data_quality, analytics, modelling, ingest, activity, grades),
)


def discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the module's functions whose only positional parameters are ``(spark, data_dir)``."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getfullargspec(member).args == ["spark", "data_dir"]
    }


JOBS = {name: job for module in _MODULES for name, job in discover_jobs(module).items()}
