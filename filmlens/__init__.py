"""filmlens: clean, link and explore film catalog and rating exports on Spark.

The package is a set of plain functions over Spark ``Column`` and
``DataFrame`` objects; the caller owns the ``SparkSession``.

* :mod:`filmlens.functions` - column rules (keys, amounts, years, ratings,
  genres, whole-word genre matching, display text);
* :mod:`filmlens.operators` - table operators (role binding, cleaning, floors,
  matching, deduplication, ordering, dashboard filters and summaries);
* :mod:`filmlens.sources` - Parquet tables, CSV scans and writes, keyword
  file selection;
* :mod:`filmlens.plans` - composed jobs: curation, exploration views, answers
  to dashboard filter requests, and the named queries over a table folder;
* :mod:`filmlens.streaming` - the curation and the request answers kept
  current from streams.
"""

__version__ = "0.1.0"
