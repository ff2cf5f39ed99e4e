"""Preparing text corpora for language-model training.

Each module holds one operator on Spark DataFrames.  Nothing else in the
package imports this subpackage.
"""
