"""Operators and a pipeline that turn a document corpus into training data.

Operators take and return DataFrames and keep every row they are given:

* ``chat`` - conversations as one training string with a loss mask;
* ``quality_rules`` - text rules whose cutoffs carry a false-rejection bound;
* ``sharding`` - a reproducible shuffle into shards of equal row counts;
* ``toxicity`` - class-conditional language models;
* ``decontamination`` - benchmark passages found inside documents;
* ``licenses`` - licence notices found inside documents;
* ``simhash`` - groups of near-identical documents;
* ``quality_model`` - a small neural quality classifier;
* ``packing`` - length buckets and token-budget batches;
* ``token_files`` - token ids in Arrow files with random access;
* ``repeated_text`` - long passages that occur more than once, removed;
* ``periodic_runs`` - the same few words again and again, found and collapsed;
* ``search`` - the best documents for each query by the words they share.

Each module ends with a job over the tables of a folder.
"""
