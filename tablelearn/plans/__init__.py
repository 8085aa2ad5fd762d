"""End-to-end jobs over a folder of landing tables.

Every public job takes ``(spark, tables_dir)`` and returns a DataFrame;
side outputs (models, coefficient tables, quarantine tables) are written
to a new folder under ``spark.checkpoint.dir``.
"""
