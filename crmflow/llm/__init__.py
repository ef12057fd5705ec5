"""Operators that turn raw text into training data for language models.

Each module holds one operator that takes and returns DataFrames:

* ``piece_codec``          - SentencePiece encoding and decoding.
* ``sequence_packing``     - packing of tokenized documents into fixed-length sequences.
* ``suffix_tree_lm``       - language-model scores from a probabilistic suffix tree.
* ``language_mixture``     - language shares of each document.
* ``host_reputation``      - URL rules and host reputation.
* ``quality_discriminant`` - quality scores from a quadratic discriminant.
* ``quality_rules``        - text rules whose cutoffs keep a bound on false rejections.
* ``shingle_join``         - near-duplicate links and classes.
* ``block_identity``       - exact duplicates.
* ``chat_format``          - one training example per assistant reply.
* ``turn_repair``          - faults of conversations and the cheapest edits that mend them.
* ``cell_clustering``      - centroid clusters of embeddings.
* ``shard_balance``        - shards of equal size that keep copies together.

``queries`` applies them to the tables of a folder.
"""
