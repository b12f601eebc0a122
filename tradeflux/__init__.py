"""tradeflux: commodity-trade analytics on PySpark.

The package turns delivered trade declarations into the standard trade reports
(counts by reporter, year, chapter and flow; whole-dollar yearly means; largest
and smallest values per reporter and year) and provides the file plumbing
around them: validated ingestion of delimited deliveries, archive readers,
sorted text reports and compaction of many-part text folders.

Every operator is a DataFrame-to-DataFrame function, so Catalyst plans the
scan, the partial aggregation and the shuffle; Python runs on executors only
where archives have to be opened.
"""

__version__ = "0.1.0"
