"""kirana: retail data preparation, validation and reporting on Apache Spark.

The package is organised by what a data team does with shop data:

* ``sources``   -- reading the shop tables and the scraped catalog, CSV in and out,
                   declared table schemas.
* ``functions`` -- column expressions: missing-value tokens, parsing, price tiers,
                   line values.
* ``operators`` -- DataFrame -> DataFrame building blocks: profiling, imputation,
                   constraint checks, intake validation, ordered batch application,
                   physical layout.
* ``plans``     -- the jobs and reports, each a function of ``(spark, folder)`` that
                   reads the tables in ``folder`` and returns a DataFrame.
* ``streaming`` -- the intake jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"
