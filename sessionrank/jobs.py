"""Job discovery and lookup of default job options."""

import inspect

from sessionrank.plans import (
    baselines,
    bayes,
    blending,
    daily,
    evaluation,
    features,
    ingestion,
    predictions,
    preparation,
    prices,
    ranker,
    regression,
    sequences,
    similarity,
    submission,
)
from sessionrank.plans.job import Job
from sessionrank.streaming import bayes as bayes_streams
from sessionrank.streaming import events as event_streams
from sessionrank.streaming import predictions as prediction_streams

_MODULES = (
    ingestion,
    preparation,
    features,
    prices,
    similarity,
    baselines,
    bayes,
    regression,
    ranker,
    sequences,
    predictions,
    blending,
    evaluation,
    submission,
    daily,
    event_streams,
    bayes_streams,
    prediction_streams,
)


def discover_jobs() -> dict[str, Job]:
    """Return the job modules' functions that take ``spark`` and ``data_dir``, keyed by name in workflow order."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def get_job_defaults(job: Job) -> dict[str, object]:
    """Return a job's keyword-only options and their default values."""
    return dict(inspect.unwrap(job).__kwdefaults__ or {})
