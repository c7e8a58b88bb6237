"""martlens: clickstream and ad-click analytics for an online shop on Spark.

``operators`` hold the DataFrame transformations, ``plans`` the reports and
jobs built from them, ``streaming`` the real-time ad-click job, ``sources``
reading and writing, and ``functions`` shared column expressions.
"""
