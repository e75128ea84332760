"""Operators that prepare text corpora for language-model training.

Each module holds one operator as DataFrame-in, DataFrame-out functions, and the job that
applies it to the tables of a corpus folder with production parameters.
"""
