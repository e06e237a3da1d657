"""Distributed report generation for tables of any size.

Rows are formatted on the executors, so a report is a directory of part files that form one document when concatenated
in filename order (``cat part-*``, or ``hadoop fs -getmerge``). A small sorted report is a single file.
"""
