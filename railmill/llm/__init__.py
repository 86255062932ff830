"""Prepare text for training language models: filter, deduplicate, score, archive and pack it.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``.
Unless documented otherwise:

* null text is treated as an empty string, and text is never truncated;
* other columns are ignored regardless of name, and filters pass them through unchanged;
* empty input produces empty output;
* per-document operators return one result per row, including rows with null or duplicate ids;
* cross-document operators first apply :func:`railmill.llm.corpus.deduplicate_by_id`.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
