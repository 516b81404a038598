"""occurlab: Spark jobs that clean, join, profile and model aviation occurrence exports.

The library is organised by what a data team touches:

* ``sources``   reading the raw exports with declared schemas, CSV export and versioned tables
* ``functions`` column expressions that parse dirty text (dates, times, coordinates, counts, prose)
* ``operators`` DataFrame -> DataFrame building blocks (reductions, imputation, profiles, tests,
  regression, nearest neighbours, clustering, term counts, data-quality checks)
* ``plans``     the staged master-table build and the analysis jobs that read it
* ``streaming`` Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
