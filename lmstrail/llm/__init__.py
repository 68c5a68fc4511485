"""Preparation of text corpora for language-model training.

Each module holds one operator as a DataFrame function with its own general
interface, and the query that applies it to a folder of tables:

- ``secrets``        credentials, scored by the cost of guessing them
- ``mixing``         sampling sources to target weights
- ``exact_dedup``    copies found by a stateful stream
- ``personal_data``  personal data found by patterns and a sequence model
- ``packing``        documents packed into training sequences
- ``vector_search``  exact top-k search by inner product
- ``quality``        a rule ensemble that scores document quality
- ``token_files``    token ids in Arrow files with random access
- ``likelihood``     masked pseudo-likelihood of documents
- ``similarity_join`` near copies by n-gram Jaccard similarity
- ``merkle_manifest`` digests that prove which documents a data set holds
- ``byte_pairs``     byte-pair encoding of texts of any length, and decoding
- ``whitening``      embeddings turned to uncorrelated components
"""
