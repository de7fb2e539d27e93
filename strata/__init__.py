"""strata: a PySpark engine that turns raw delivered files into validated, analysis-ready tables.

Layers:
- raw ("bronze") tables: files landed as-is plus lineage columns;
- curated ("silver") tables: deduplicated, cleansed and rule-checked rows, with
  rejected rows sent to quarantine, facts upserted and dimensions kept as type-2 history;
- aggregate ("gold") tables: profit reports.

Every operator is a plain function over DataFrames and Columns; specs and jobs are thin
layers that read source tables, call those operators and write Parquet tables.
"""

__version__ = "0.1.0"
