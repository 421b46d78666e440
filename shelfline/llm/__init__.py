"""Preparing text corpora for language-model training.

Each module holds one operator over any DataFrame with the right columns, and
a plan that applies it to the landed tables of a folder. Nothing else in the
package imports this one.
"""
