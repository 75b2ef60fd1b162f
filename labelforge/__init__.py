"""labelforge: labelled text datasets and evaluated classifiers from a Q&A warehouse, on Spark.

The library is a set of plain functions over DataFrames and Columns:

* ``functions`` - column expressions (text cleaning, word counts, dataset slugs, tokenising).
* ``sources``   - warehouse tables, snapshots, the export ledger, CSV exchange, vectors, model bundles.
* ``operators`` - selection rules, skew-safe joins, sampling, features, evaluation, models.
* ``plans``     - composite jobs: dataset builds, daily exports, training and scoring.
* ``streaming`` - incremental versions of the dataset and scoring jobs.
* ``queries``   - one ``(spark, root)`` function per named report over a warehouse root.
"""

__all__ = ["settings"]
