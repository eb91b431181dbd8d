"""The insert feed: incoming rows for five of the stored tables, one per ``intake_line``.

Each line stores its foreign keys as columns and its other values as string cells. A batch is the set
of lines with the same ``target_table`` and ``batch_id``. Redelivered lines are exact duplicates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrangle.model.spec import TableSpec
from quadrangle.model.tables import (
    CAMPUS_EVENT,
    EVENT_VOLUNTEER,
    FEEDBACK,
    REGISTRATION,
    SURVEY_RESPONSE,
)

FEED_TARGETS = (REGISTRATION, FEEDBACK, SURVEY_RESPONSE, EVENT_VOLUNTEER, CAMPUS_EVENT)


def filter_lines_for_table(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the lines for one target table, including duplicates."""
    return feed.filter(F.col("target_table") == spec.name)


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Remove duplicate lines. For streaming input, previously seen line ids are kept in state."""
    if not lines.isStreaming:
        return lines.distinct()

    # Streaming deduplication has no map-side step, so deduplicate each Arrow batch first. Otherwise,
    # every copy of a line that a faulty producer keeps resending would be shuffled to the same task.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["line_id"], return_index=True)[1])

    return lines.mapInArrow(deduplicate_batches, lines.schema).dropDuplicates(
        ["line_id"]
    )


def get_distinct_lines(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the deduplicated lines for one target table, with only the columns needed to build its rows."""
    fk_columns = [field.name for field in spec.foreign_keys]
    lines = filter_lines_for_table(feed, spec)
    return deduplicate_lines(
        lines.select("line_id", "batch_id", "received_at", *fk_columns, "cells")
    )
