"""Text corpus preparation for language model training.

``quality``     rule-based document quality filtering
``lines``       deduplication of repeated line sequences, keeping the first occurrence
``substrings``  exact substring deduplication
``jaccard``     near-duplicate detection using word shingles
``mixing``      upsampling and downsampling of sources to target weights
``bpe``         byte-level BPE encoding and decoding
``main_text``   article text extraction from web pages
``warc``        a content-addressed web archive
``licences``    detection of licence texts and notices
``search``      exact top-k vector search
``plans``       predefined pipelines that run each of these on a folder of tables

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
