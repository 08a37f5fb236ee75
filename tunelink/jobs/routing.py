"""Jobs that route each row to exactly one output partition."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tunelink.operators.index import SongIndex
from tunelink.operators.quality import with_rejection_reason
from tunelink.operators.review import DECISIONS, triage_matches
from tunelink.sources.tables import write_partitioned


def quarantine_records(records: DataFrame, output_dir: str) -> DataFrame:
    """Write whole records to ``status=valid`` or ``status=quarantined``; return the latter."""
    status = when(col("reason").isNull(), "valid").otherwise("quarantined")
    validated = with_rejection_reason(records).withColumn("status", status)
    written = write_partitioned(
        validated, "status", ("valid", "quarantined"), f"{output_dir}/records"
    )
    return written.filter(col("status") == "quarantined").drop("status")


def route_matches(records: DataFrame, index: SongIndex, output_dir: str) -> DataFrame:
    """Write matches to ``decision=accept``, ``decision=review`` or ``decision=unmatched``."""
    return write_partitioned(
        triage_matches(records, index), "decision", DECISIONS, f"{output_dir}/matches"
    )
