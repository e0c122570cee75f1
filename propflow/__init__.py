"""propflow: user-behaviour and conversion-propensity analytics on Spark.

The package turns raw marketing logs (touches, host visits, calls, funnel
events) and wide per-user tables into model-ready features, trains and scores
conversion models, labels web domains against a taxonomy, extracts records
from stored pages and shapes daily report tables.  Everything is expressed as
``DataFrame -> DataFrame`` or ``Column -> Column`` functions so that Catalyst
plans, prunes and distributes the work.

Sub-packages:

* ``sources``   -- readers and writers (Parquet tables, CSV, workbooks, text, model stores)
* ``functions`` -- column expressions (cleaning, parsing, hashing, dates)
* ``operators`` -- table operators (behaviour features, vocabularies, splits,
  feature encoders, metrics, scoring, labelling, page extraction, reports)
* ``plans``     -- end-to-end jobs over a folder of input tables
* ``streaming`` -- incremental jobs over tables read as streams
"""

__version__ = "0.1.0"
