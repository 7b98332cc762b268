"""Jobs that prepare text corpora for training language models.

Every operator takes a table of documents (``doc_id``, ``text`` and any other columns) as a
DataFrame and returns a DataFrame. Texts are split into words, lines and n-grams with NumPy,
one Arrow batch at a time; Spark partitions, shuffles, joins and aggregates the rows.
"""
