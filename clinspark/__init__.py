"""Spark jobs for preparing cancer-registry and pathology data.

Plain ``DataFrame -> DataFrame`` functions, grouped by the data they work on:

* ``operators``  table-level jobs (merge, profile, roster, reports, XML, ...)
* ``functions``  column expressions the jobs share
* ``sources``    readers and writers for delimited, JSON, text and JDBC data
* ``plans``      whole jobs over a folder of Parquet tables, ``(spark, dir) -> DataFrame``
* ``streaming``  the incremental search-index load
"""
