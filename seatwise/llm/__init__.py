"""Preparing text corpora for language-model training: filtering, deduplication, packing and archives.

Every operator takes and returns DataFrames. The work is partitioned and shuffled by Spark; numpy
and native text libraries run inside Arrow batches where column expressions cannot state the step.
"""
