"""Text corpus preprocessing for language model training.

=========================  ==========================================================================
``html_extraction``        main content extraction from web pages using a decision tree on text blocks
``quality_rules``          quality filters with thresholds certified on labelled documents
``compression_quality``    quality scoring using two zstandard dictionaries
``chunk_recipes``          exact duplicate grouping using recipes of content-defined chunks
``simhash``                near-duplicate grouping using SimHash with pigeonring filtering
``lempel_ziv``             word sequence deduplication using relative Lempel-Ziv parsing
``suffix_array``           byte-level substring deduplication using two-stage suffix sorting
``periodic_runs``          detection of periodic word repetitions using string synchronising sets
``decontamination``        benchmark question detection, including variants in numbers and names
``secret_scans``           key and password detection using regexes and character-level Markov models
``token_counts``           per-document token counts, cached by content digest
``mixing``                 document ordering that gives each source its target proportion
``merkle``                 a manifest for verifying documents, with a version for each tampered one
=========================  ==========================================================================

Documents are DataFrames with a long ``doc_id`` and a string ``text``. Unless an operator says otherwise:

- Null text is treated as empty, and texts are never truncated.
- Every row is a document. Rows with a null or duplicate ``doc_id`` each get their own result row, and
  identical rows count as duplicates of each other.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect a result, regardless of their names. Functions that filter or rewrite
  documents pass them through unchanged, and the others drop them. Only mixing adds columns to
  documents, overwriting any existing columns with the same names.
"""
