"""paddock: a Spark-native lakehouse for motor-racing results.

Raw deliveries (one dated batch per feed) are cleaned and loaded into a silver
layer, then refined into gold tables and reports:

* ``paddock.sources``   - readers for raw deliveries (tables or dated files)
                          and catalog registration.
* ``paddock.functions`` - column expressions shared by the jobs.
* ``paddock.operators`` - table operators: keyed upsert, partition replace and
                          append, change reports, batch validation.
* ``paddock.plans``     - the jobs: ingestion, gold refresh, delivery history,
                          reports and analytics.
* ``paddock.streaming`` - Structured Streaming variants of the loads.
* ``paddock.runs``      - one callable per job or report taking
                          ``(spark, raw_dir)``.
"""

__version__ = "0.1.0"
