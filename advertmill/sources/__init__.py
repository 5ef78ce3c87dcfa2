"""Readers and writers for files, keyed tables, snapshots, dictionaries, catalogs and databases."""
