"""Job metrics, logged as one line of JSON per report to the ``driftscope`` logger."""

import json
import logging
from typing import Any

logger = logging.getLogger("driftscope")


def log_metrics(job: str, **figures: Any) -> None:
    """Log a job's metrics. Handlers can read the raw values from the record's ``job`` and ``figures`` attributes."""
    metrics_json = json.dumps(figures, default=str, ensure_ascii=False)
    logger.info("%s %s", job, metrics_json, extra={"job": job, "figures": figures})
