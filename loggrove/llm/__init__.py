"""Jobs that prepare a text corpus for training language models.

Each module implements one job end to end:

* ``html_extraction`` and ``warc`` extract articles from web pages and archive the pages.
* ``quality``, ``quality_rules`` and ``personal_data`` assess text quality and redact PII.
* ``source_divergence`` and ``prefix_trie`` compare sources and find shared conversation prefixes.
* ``fingerprints``, ``near_duplicates`` and ``embedding_duplicates`` detect duplicates.
* ``bpe``, ``packing`` and ``token_shards`` tokenize texts, pack sequences and write indexed shards.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
