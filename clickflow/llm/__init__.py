"""Operators that turn a raw document collection into training data.

Each module holds one operator: a general function over a DataFrame of
documents and a ``*_job`` that applies it to the tables of a folder.  All of
them take null texts as empty, ignore extra columns and accept empty tables.
"""
