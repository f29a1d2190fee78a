"""Jobs that prepare text corpora for language-model training.

Every operator takes and returns DataFrames; ``queries`` binds them to the corpus
tables ``documents``, ``pages`` and ``labels``.
"""
