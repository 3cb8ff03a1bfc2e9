"""Prepare a text corpus for training language models.

``extraction``  main content extraction from web pages
``language``    language identification with rejection
``quality``     model-based quality scoring
``exact``       exact document deduplication
``minhash``     near-duplicate detection for documents
``lattice``     near-duplicate detection for embeddings
``lines``       cross-document line deduplication; ``line_batches`` persists the index between jobs
``substrings``  substring deduplication
``mixing``      source interleaving by target weight
``pieces``      SentencePiece tokenization with BPE dropout
``merkle``      a row-level integrity manifest; ``manifest_versions`` updates and compares it
``licenses``    licence names and notices
``negatives``   hard negative mining over labelled embeddings

``model_files`` saves the models trained by the first three modules for reuse on later corpora.

A document has an integer ``doc_id`` and a ``text``. Words are delimited by ASCII whitespace. An
operator that adds columns overwrites input columns with the same names and preserves all others.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
