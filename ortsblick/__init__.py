"""Area comparison and rent-affordability analytics on Apache Spark.

The package cleans and joins messy district and area statistics, assigns map
features to areas, builds a star schema, profiles data quality, engineers and
segments area features, scores rent affordability, recommends areas for whole
tables of household requests and answers questions from a document folder.

Layout:

* ``sources``   - table readers with declared schemas and versioned table output
* ``functions`` - column expressions (name keys, number parsing, rent curve, text)
* ``operators`` - DataFrame to DataFrame building blocks
* ``plans``     - the named jobs, each a function of (spark, input folder)
* ``streaming`` - incremental jobs built on Structured Streaming
"""

__version__ = "0.1.0"
