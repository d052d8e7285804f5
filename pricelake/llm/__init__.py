"""Preparing text corpora for language-model training: operators on document tables.

Every operator takes and returns DataFrames and runs on the executors.
Executors import this package; :func:`pricelake.llm.running.prepare` sends it
to them with the session, so they need no installed copy.
"""
