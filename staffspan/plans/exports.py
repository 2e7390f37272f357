"""Exports for tools outside Spark."""

from pyspark.sql import DataFrame

from staffspan.reports.careers import record_timelines

TIMELINE_SCHEMA = """
    person_id bigint,
    empl_record int,
    standing_rows bigint,
    timeline array<struct<eff_date:date, position_no:bigint, empl_class:string, pay_status:string>>
"""


def export_timelines(transactions: DataFrame, folder: str) -> DataFrame:
    """Write each record's timeline to a new ``folder`` as JSON Lines, and read the output back."""
    record_timelines(transactions).write.json(folder, ignoreNullFields=False)
    return transactions.sparkSession.read.json(folder, TIMELINE_SCHEMA, mode="FAILFAST")
