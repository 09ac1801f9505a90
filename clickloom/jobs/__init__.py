"""End-to-end jobs that read inputs, write outputs and report summary metrics."""

import json
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


class JobResult(NamedTuple):
    """A job's main output DataFrame and its JSON-serializable summary metrics."""

    rows: DataFrame
    report: dict


def finish_job(job_name: str, rows: DataFrame, /, **report: object) -> JobResult:
    """Log a job's metrics and return them with its output DataFrame."""
    log.info("%s: %s", job_name, json.dumps(report, default=str))
    return JobResult(rows, report)
