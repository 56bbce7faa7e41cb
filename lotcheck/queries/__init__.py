"""Predefined queries, each a function of ``(spark, data_dir)``.

``data_dir`` contains one ``<table>.parquet`` per input table. Queries run as of today unless the
caller specifies a run time; see ``clock``. Queries that write output use a scratch folder; call
``lotcheck.jobs`` directly to choose the output folder.
"""
