"""Ingestion of a raw extract into a typed base table and a quarantine table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffspan.functions.categories import first_match
from staffspan.functions.dates import parse_date
from staffspan.functions.positions import transaction_position_number
from staffspan.session import run_concurrently
from staffspan.sources import schemas
from staffspan.sources.warehouse import Warehouse

BASE_TABLE = "transactions"
QUARANTINE_TABLE = "transactions_quarantine"


def ingest_transactions(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Publish deduplicated transactions to the base and quarantine tables, and return their union.

    Each row keeps all its columns and gains ``raw_date`` (the unparsed date), ``copies`` (its
    occurrence count) and ``outcome`` ('loaded' or the rejection reason). Values that cannot be cast,
    such as 'TBD' for a position number, are recorded in ``bad_values`` and quarantine the row.
    """
    outcome_rules = [
        (F.isnotnull("bad_values"), "bad_value"),
        (F.isnotnull("eff_date"), "loaded"),
        (F.col("raw_date") != "", "bad_date"),
    ]
    derived_columns = {
        "raw_date": F.col("eff_date"),
        "eff_date": parse_date("eff_date"),
        "position_text": transaction_position_number(),
    }
    conformed_df = schemas.conform_to_schema(
        raw_df, schemas.EXTRACT_SCHEMA, rejects="bad_values"
    )

    def deduplicate_and_publish(table_name: str, df: DataFrame) -> DataFrame:
        deduplicated_df = df.groupBy(*map(schemas.quoted, df.columns)).agg(
            F.count("*").alias("copies")
        )
        outcome = first_match(outcome_rules, "missing_date")
        return warehouse.publish(
            table_name,
            deduplicated_df.withColumns(derived_columns).withColumn("outcome", outcome),
        )

    is_valid = derived_columns["eff_date"].isNotNull() & F.isnull("bad_values")
    table_filters = {BASE_TABLE: is_valid, QUARANTINE_TABLE: ~is_valid}
    jobs = [
        partial(deduplicate_and_publish, table_name, conformed_df.filter(condition))
        for table_name, condition in table_filters.items()
    ]
    loaded_df, quarantined_df = run_concurrently(warehouse.spark, jobs)
    return loaded_df.unionByName(quarantined_df)
