"""Display labels for status codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def status_label(status, labels: dict[int, str]) -> Column:
    """The label of ``status`` from ``labels``; other codes are shown as their digits."""
    status = F.col(status) if isinstance(status, str) else status
    if not labels:
        return status.cast("string")
    mapping = F.create_map(*[x for code, label in sorted(labels.items())
                             for x in (F.lit(int(code)), F.lit(label))])
    return F.coalesce(F.try_element_at(mapping, status), status.cast("string"))
