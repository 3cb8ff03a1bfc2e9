"""Turn noisy retail product search results into clean daily price tables.

The layers, from the bottom up:

``functions``  column expressions
``operators``  DataFrame transformations
``models``     machine learning estimators
``sources``    schema definitions, stored tables and file formats
``jobs``       batch entry points that load, curate and audit stored tables
``streaming``  incremental updates to the same tables with Structured Streaming
``plans``      predefined queries over a directory of input tables

The separate, optional ``llm`` subpackage prepares text corpora for training.
"""

__version__ = "0.1.0"
