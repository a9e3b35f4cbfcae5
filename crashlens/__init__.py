"""crashlens: Spark analytics over road-crash record extracts.

The package answers questions about crashes (fatalities, vehicle makes,
licensing, alcohol, damage, speeding, driver demographics) from tables of
units, primary persons, charges, damaged property, licence restrictions and
endorsements.  Every analysis is a lazy DataFrame transformation: nothing
runs until the caller acts on the result, so Catalyst can prune columns, push
filters into the scan and pick join strategies at run time.

Layout:

- ``sources``    table contracts, configured loading (CSV or Parquet)
- ``functions``  reusable ``Column`` predicates and report-line rendering
- ``operators``  relational building blocks: deterministic ranking,
                 pre-aggregated pair counting, duplicate removal
- ``plans``      the analyses, data-quality jobs and the report job
- ``streaming``  incremental versions of selected analyses
- ``models``     a unit fatality model on Spark ML
- ``entrypoints`` one ``(spark, data_dir)`` function per analysis
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
