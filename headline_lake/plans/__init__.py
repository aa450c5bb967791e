"""End-to-end jobs: landing, loading, merging and maintaining the layers,
plus one query function per published query taking ``(spark, tables_dir)``."""
