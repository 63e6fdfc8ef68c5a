"""Preparing a text corpus for training language models.

``quality``          rules that reject junk, run cheapest per rejection first
``line_templates``   removal of boilerplate lines, found by a log-template tree
``near_duplicates``  groups of nearly equal documents, by MinHash with tensored bands
``passages``         removal of paragraphs and passages that an earlier document has
``decontamination``  documents that hold a benchmark item, also with other names and numbers
``licenses``         licence notices, by an exact set-similarity join
``language_model``   a hidden Markov model of the corpus, and the likelihood of each text
``token_rollup``     token totals that follow inserts, revisions and deletes
``packing``          documents packed into training sequences by a genetic algorithm
``sharding``         a uniform shuffle into shards of exact sizes
``queries``          each of these over a folder of tables

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator says otherwise:

* it returns each input row once, repeated rows included, and no rows for an empty table;
* other columns pass through, null or not, except that a result column replaces one of its name;
* a null text counts as empty, and a null ``doc_id`` ranks after all others;
* texts are processed whole, with memory in proportion to the longest one;
* it reads its input more than once, so a costly or random input should be written to a table first.

Words, shingles and documents are told apart by 64-bit hashes. Among ten billion of a kind, a handful collide.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
