"""End-to-end jobs: each reads the landed tables under a base folder and
returns (or writes) one result. Signature: ``job(spark, base_dir, **params)``."""
