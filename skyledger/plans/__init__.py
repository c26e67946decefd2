"""End-to-end jobs over a data folder of named Parquet tables.

Every public function here takes ``(spark, data_dir)`` and returns a
DataFrame; jobs that produce stage tables write them through a
:class:`~skyledger.sources.stages.StageStore` under the session's shared
checkpoint folder (or one passed in).
"""
