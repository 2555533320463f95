"""Text corpus preparation for language model training.

Nothing else in the library depends on this package. Its operators are:

- ``html_text``: main content extraction from web pages.
- ``warc_writer``, ``warc_reader`` and ``captures``: WARC I/O and reassembly of the recorded transactions.
- ``near_duplicates``, ``repeated_passages`` and ``similar_vectors``: three kinds of deduplication.
- ``decontamination``: benchmark contamination detection.
- ``personal_data`` and ``secret_scan``: detection of PII and secrets that must be excluded from training.
- ``quality``: model-based document quality filtering.
- ``mixing``: source mixing by target weights.

``queries`` applies them to a directory of tables.
"""
