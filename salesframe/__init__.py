"""salesframe: sales-export analytics as Spark DataFrame jobs.

The library conforms loosely structured sales exports to one schema, cleans
dates and numbers, derives line sales and profit, and computes the KPI,
breakdown, trend, search and extract tables of a sales dashboard, for one
selection or for many selections at once.

Subpackages:

* ``functions``: column expressions (cell cleaning, date parsing, labels, KPI sums).
* ``sources``: table and CSV input, CSV extracts, work folders.
* ``operators``: DataFrame -> DataFrame steps (conform, prepare, filter, aggregate).
* ``plans``: whole jobs that read source tables from a folder and return results.
* ``streaming``: Structured Streaming ingest and running totals.
"""

__version__ = "0.1.0"
