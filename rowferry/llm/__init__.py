"""Text corpus preprocessing for language model training.

======================  ========================================================================
``exact_dedup``         Finds exact duplicates; a Bloom filter avoids shuffling unique texts.
``jaccard_join``        Clusters near duplicates by exact Jaccard similarity of word shingles.
``line_dedup``          Drops lines already seen in an earlier document, such as boilerplate.
``substring_dedup``     Removes long duplicate byte substrings using a suffix array.
``decontamination``     Finds documents that contain text from evaluation benchmark items.
``quality``             Learns to rank documents from preferences and drops the lowest ranked.
``url_filter``          Applies blocklists and allowlists to URLs without a join.
``mixing``              Interleaves sources according to target weights within a budget.
``token_files``         Writes and reads the corpus as compact files of token ids.
``warc``                Writes WARC archives, makes them seekable and reads them by index.
======================  ========================================================================

``queries`` applies each operator to the corpus tables in a folder. Operators take and return
DataFrames and may scan their input more than once, so inputs must be materialized or deterministic.
Use ``rowferry.scratch_space`` to release the temporary tables that back their results.
"""
