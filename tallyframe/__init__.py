"""tallyframe: Spark jobs for visitor logs, page link graphs and Spark event logs.

* ``sources``: readers for the raw inputs (CSV records, title and adjacency
  text, JSON event lines, watched folders, Kafka topics).
* ``operators``: DataFrame-to-DataFrame operators (rankings, anti-joins,
  degrees, event metrics, report text).
* ``plans``: ready queries over a folder of input tables, and whole jobs that
  read files and write results.
* ``streaming``: the event-log monitor as a Structured Streaming query with
  recoverable state.
"""

__version__ = "0.1.0"
