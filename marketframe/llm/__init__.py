"""Preparing text corpora for language-model training: filtering, de-duplication, formatting and packing.

Each module holds one operator as ``DataFrame -> DataFrame`` functions with their parameters,
and the job ``(spark, base) -> DataFrame`` that applies it to a stored table.
"""
