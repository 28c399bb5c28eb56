"""Corpus preparation for language-model training.

Each module holds one operator over DataFrames of documents or vectors:

* ``langid``        language identification by summing over all segmentations
* ``lines``         removal of lines that a site repeats on many of its pages
* ``simhash``       near-duplicate groups from 64-bit fingerprints and BK-trees
* ``credentials``   credential patterns and a randomness test battery
* ``packing``       training sequences packed over several context sizes
* ``token_files``   token ids in ORC files with indexes and Bloom filters
* ``transducer``    streaming byte-pair encoding and decoding
* ``kneser_ney``    n-gram language model scored from memory-mapped hash arrays
* ``neighbours``    approximate nearest neighbours over an NN-descent graph
* ``pivot_index``   exact top-k search over a pivot-distance index
* ``periodic_runs`` stretches that repeat one period of words, and texts without the repeats
* ``spelling``      rare words that are one edit away from a frequent one
* ``warc``          web archives, written with revisits and put together by capture

``jobs`` has ``(spark, tables_dir)`` functions that apply them to whole tables.
"""
