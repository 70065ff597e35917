"""Operators that prepare text, vectors and web pages for training language models.

Each module holds one operator with its own general interface, and one
``(spark, source_dir)`` function that applies it to the whole table:

* ``topk``       - exact top-k inner-product search with pivot bounds
* ``mixing``     - mixing sources to target weights
* ``licenses``   - licence scan by canonical digests
* ``repeats``    - removal of repeated byte strings across documents
* ``similar``    - similarity join on word shingles, with components
* ``token_files``- token-id files in 64-bit packed words
* ``pii``        - personal data, with context patterns learned from the corpus
* ``bpe``        - byte-level BPE encoding and decoding
* ``quality``    - quality rules and robust multivariate outliers
* ``warc``       - WARC archives with one gzip member per record
* ``whitening``  - whitening of embeddings by shifted Cholesky QR
* ``chats``      - reply trees formatted as training conversations (takes DataFrames only)
* ``ranked_search`` - ranked lexical search over sorted lists

Nothing else in the library imports this package.
"""
