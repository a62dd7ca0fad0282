"""Text preprocessing for language model training.

Each operator is a module of DataFrame functions:

- :mod:`.quality` scores documents using signals from their source sites;
- :mod:`.line_dedup`, :mod:`.span_dedup` and :mod:`.near_dedup` deduplicate lines, spans and
  documents, and :mod:`.fingerprints` estimates the overlap between two texts;
- :mod:`.decontamination` finds documents that contain benchmark items;
- :mod:`.pieces` and :mod:`.token_files` tokenize texts, and :mod:`.sharding` shards a corpus;
- :mod:`.warc` writes and reads web archives.

:mod:`.documents` defines the document conventions they share. The rest of ``ridewait`` does not
depend on this package.
"""
