"""Text corpus preparation for language-model training: filter, deduplicate, mix, pack and store.

Operators take and return DataFrames. Documents are rows of ``doc_id`` (an integer) and ``text``.
Nothing else in barspark imports this package.

When rows are joined back to an aggregate over the same keys, the aggregate is staged first. Spark
then knows its size, and adaptive query execution can split a skewed key across many tasks, which
it cannot do while the join reuses the aggregate's partitioning.
"""
