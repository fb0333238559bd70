"""Text corpus preprocessing for language model training.

Operators: ``quality``, ``toxicity`` and ``url_filter`` filter documents; ``line_dedup``, ``simhash`` and
``revisits`` deduplicate; ``decontamination`` removes benchmark text; ``bloom_lm`` scores text; ``neighbours``
searches embeddings; ``packing`` builds training sequences. ``queries`` applies each to a directory of tables.

Nothing else in the library depends on this package.
"""
