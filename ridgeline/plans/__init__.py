"""End-to-end flows, each exposed as named queries of ``(spark, root)``.

``root`` is a folder of ``<table>.parquet`` files holding the raw inputs.
"""
