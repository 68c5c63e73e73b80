"""Preparing text corpora for language-model training, as distributed Spark operators.

Each module holds one operator; ``jobs`` runs them on a folder of tables.
"""
