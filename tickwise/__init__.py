"""tickwise: Spark-native analytics for daily market bars.

The library lands vendor bar extracts, company JSON and news feeds as clean
tables, derives technical indicators and 0/1 flags for many instruments at
once, mines flag conjunctions that predict the next move, scores them
walk-forward, turns signals into trade ledgers, and profiles, selects and
models a labelled table of trade setups.  Every operator is a
``DataFrame -> DataFrame`` transformation; series are keyed by ``ticker`` and
ordered by ``ts``.
"""

__version__ = "0.1.0"
