"""Storage for samples: the keyed table, the document index, the archive and the quarantine."""
