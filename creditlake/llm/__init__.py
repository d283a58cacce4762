"""Operators that prepare large text collections for training language models.

Each module holds one operator as functions over DataFrames, and a job of
``(spark, folder)`` that applies it to the tables of a folder:

* ``repeats``       - finds and removes long byte strings that occur more than once
* ``token_files``   - token ids stored as searchable wavelet matrices
* ``toxicity``      - scores abusive language, misspellings included
* ``bpe``           - byte-pair encoding and decoding
* ``vectors``       - links near-identical embeddings
* ``simhash``       - links documents with near-identical fingerprints
* ``quality``       - keeps documents whose statistics look like their language
* ``mixing``        - samples sources to target weights
* ``url_rules``     - blocks and allows pages by rules, listed and mined
* ``personal_data`` - finds personal data in text
* ``collocations``  - phrases whose words stand together unusually often
* ``pieces``        - SentencePiece encoding and decoding
* ``negatives``     - similar vectors with another label, for contrastive training

``components`` (connected components), ``tables`` and ``words`` are shared.
"""
