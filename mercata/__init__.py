"""mercata: Spark-native analytics for a marketplace, its catalogue and its text.

The library is organised by what the code does:

* ``sources``   - reading raw tables, typed CSV input/output and stored-page extraction.
* ``functions`` - Column-level helpers (money, dates, text normalisation).
* ``operators`` - reusable DataFrame -> DataFrame building blocks (dedup, ranking,
  profiling, features, similarity, models, metrics).
* ``plans``     - the reports and jobs themselves, each a function of
  ``(spark, tables_dir, **parameters)`` returning a DataFrame.
* ``streaming`` - Structured Streaming jobs over the same tables read as streams.
"""

__version__ = "0.1.0"
