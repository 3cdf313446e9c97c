"""Grouped record summaries on Spark.

Conditional counts, sums, means and percentages, score banding, validated
tallies with first-N quotas, integer series and labelled text reports,
expressed as DataFrame and Column functions that run on any Spark cluster.

Subpackages:

* ``functions``  – Column expressions (predicates, bands, codes, numbers, text).
* ``operators``  – DataFrame operators (repeat removal, quotas, ordinals,
  tallies, ordered concatenation, integer series, line rendering).
* ``sources``    – table readers, token parsing of uploaded texts and sinks.
* ``plans``      – the complete jobs over the people, grades, ballots,
  bounds and token_text tables.
* ``streaming``  – Structured Streaming forms of the jobs.
"""

__version__ = "0.1.0"
