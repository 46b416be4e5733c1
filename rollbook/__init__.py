"""rollbook: keep per-student attribute tables in step with attendance sources, on Spark.

The library reconciles conflicting summary records with survivorship rules, formats
wide records into letter attributes, upserts changed values into an
entity-attribute-value store, backfills missing figures from daily attendance, and
audits or cleans the store. Every operator is a function from DataFrames to
DataFrames; jobs in :mod:`rollbook.plans.jobs` read the tables from a folder and
write new snapshots into the session's checkpoint folder.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
