"""rxpersist: medication persistence and time-to-event analysis on Spark.

From pharmacy dispensings the library builds treatment episodes, selects each
patient's first episode, derives censored follow-up time and returns
Kaplan-Meier curves, confidence bands, risk tables and log-rank tests as
DataFrames -- for one set of study settings or a whole grid of them in one job.

Subpackages:

* ``sources``   -- declared schemas, table readers and table writers.
* ``functions`` -- column expressions: calendar months, hash draws, labels, p-values.
* ``operators`` -- DataFrame -> DataFrame steps (cleaning, episodes, cohort, survival).
* ``plans``     -- end-to-end analyses and the jobs that run them over a data folder.
* ``streaming`` -- Structured Streaming jobs that keep totals and episodes current.
"""

__version__ = "0.1.0"
