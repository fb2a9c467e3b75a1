"""forumlens: Spark-native analytics for tagged, timestamped records with outcomes.

The library answers three families of questions about a Q&A forum export:

* which tags and tag pairs get the most answers and acceptances (``operators.tags``),
* how single-tag cohorts move year over year (``operators.cohorts``),
* which question properties go with being answered or accepted
  (``operators.features``, ``operators.correlations``, ``operators.breakdowns``).

Every operator is a ``DataFrame -> DataFrame`` transformation built from Spark's
built-in expressions, so Catalyst prunes columns, pushes filters into the Parquet
scan and keeps the work inside whole-stage code generation.  ``plans`` holds the
end-to-end jobs that read the tables, run the operators and write the reports;
``streaming`` holds the Structured Streaming jobs over the question export and
the metric feed.
"""

__version__ = "0.1.0"
