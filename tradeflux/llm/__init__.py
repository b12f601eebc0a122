"""Preparing text corpora for model training: filtering, deduplication, tokenizing, packing and sharding.

Every operator takes and returns DataFrames. Documents have the columns ``doc_id``
and ``text`` (others are carried where an operator returns documents); a null text
is an empty text. The functions of ``(spark, folder)`` over a folder of Parquet
tables are in ``tradeflux.llm.queries``.
"""
