"""Jobs and reports exposed as functions that take a Spark session and a folder and return a DataFrame.

The folder holds either source tables or the workspace of an in-progress conversion, and is never modified:
jobs that write do a trial run in a new workspace under the shared scratch folder. Functions that depend on the
run time or an id range take ``settings`` as a third argument.
"""
