"""End-to-end jobs: ``job(spark, base_dir) -> DataFrame``.

Each job reads the stored tables under ``base_dir`` and composes operators.
"""
