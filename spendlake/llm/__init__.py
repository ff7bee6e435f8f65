"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. Unless
documented otherwise:

- null text is treated as an empty string, and words are delimited by ASCII whitespace;
- documents are processed whole, so task memory depends only on the longest single document;
- other columns pass through unchanged, except that an output column replaces an input column of the same name;
- empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
