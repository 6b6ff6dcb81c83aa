"""Operators that prepare web text for language-model training.

Each module holds one operator with its own general interface; ``queries``
applies every operator to the tables of a dataset folder.
"""
