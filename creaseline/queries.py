"""Every query by name. Each takes a session and an input folder, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from creaseline.analysis import queries as analysis
from creaseline.dashboard import queries as dashboard
from creaseline.exploration import queries as exploration
from creaseline.jobs import queries as jobs
from creaseline.models import queries as models
from creaseline.plans import queries as summaries
from creaseline.quality import queries as quality
from creaseline.streaming import queries as streaming

Query = Callable[..., DataFrame]


def _discover_queries(module: ModuleType) -> dict[str, Query]:
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES_BY_AREA = {
    "jobs": _discover_queries(jobs),
    "summaries": _discover_queries(summaries),
    "quality": _discover_queries(quality),
    "analysis": _discover_queries(analysis),
    "exploration": _discover_queries(exploration),
    "dashboard": _discover_queries(dashboard),
    "streaming": _discover_queries(streaming),
    "models": _discover_queries(models),
}

QUERIES = {
    name: query for area in QUERIES_BY_AREA.values() for name, query in area.items()
}
