"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (or web pages) and a
job of ``(spark, tables_dir)`` that applies it to the stored tables:

* ``quality_rules``    document statistics, fixed limits and boosted trees
* ``url_rules``        allow and block rules over hosts and paths
* ``compression``      quality scores from compressed sizes
* ``mixing``           sampling sources to target token shares
* ``toxicity``         toxicity scores that ignore who a text mentions
* ``decontamination``  passages of test questions inside documents
* ``simhash``          near copies by 64-bit fingerprints
* ``passages``         passages that repeat across documents, edits allowed
* ``line_dedup``       lines that many documents share
* ``token_counts``     token counts from a compiled transducer
* ``piece_codec``      encoding and decoding with a piece vocabulary
* ``token_alignment``  how the tokens of two tokenizers correspond
* ``whitening``        whitened embeddings from exact sums

Nothing outside this package imports it.
"""
