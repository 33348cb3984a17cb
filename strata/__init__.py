"""strata: raw retail feeds to checked, analysis-ready tables on Spark.

Layers: ``sources`` (feeds, table store, discovery, bronze loads),
``functions`` (column expressions: casts, rules, log fields),
``operators`` (DataFrame-to-DataFrame building blocks), ``plans`` (the
silver, gold and governance jobs) and ``streaming`` (incremental jobs).
"""
