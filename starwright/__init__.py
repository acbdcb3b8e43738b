"""starwright: build and query a sales star schema with Spark DataFrames.

The package turns normalized operational sales tables into a dimensional
warehouse (calendar, type-1 customer dimension, hybrid type-2 product
dimension, line-grain sales fact with a reject table) and reports on it.

Layout:

* ``sources``   - table schemas, source readers, extracts, warehouse storage
* ``functions`` - scalar column functions and the calendar generator
* ``operators`` - reusable relational, dimensional, fact and quality operators
* ``plans``     - the sales model: load runs, reports and the named jobs
* ``streaming`` - Structured Streaming variants of the loads and report
"""

__version__ = "0.1.0"
