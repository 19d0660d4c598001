"""Book review analytics and recommendations on Apache Spark.

``plans`` query a folder of tables, ``jobs`` write their results, and ``streaming`` updates tables
incrementally as files arrive. All three are built from ``operators`` (DataFrame transformations),
``functions`` (column expressions) and ``sources`` (readers and writers).
"""
