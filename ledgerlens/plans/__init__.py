"""End-to-end jobs that read tables, apply operators, publish outputs and return the result.

Most take a SparkSession and a data directory (see ``sources.ledger``). Jobs that publish also take
``output_dir``, the target zone; reuse the same path to overwrite, incrementally update or resume
its tables. If it is omitted, they publish to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql.py`` with an independent DuckDB SQL reference
implementation that the tests compare against.
"""
