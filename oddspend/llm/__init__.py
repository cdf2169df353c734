"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

* null text is treated as empty, and each text is processed in full regardless of length;
* documents are identified by ``(doc_id, text)``, so a null id is valid, and rows with the same id but different
  text are distinct documents;
* other columns are never read, regardless of name, and an output column replaces an input column of the same name;
* an empty corpus produces an empty result with the usual schema.
"""
