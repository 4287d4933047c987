"""Impute missing paces per edition, and derive times and speeds from them.

An imputer is a function that takes the runners and their `encoding.fit_editions` result. It returns *fills*:
one row of ``edition_id``, ``row_id``, ``split_no`` and ``pace`` per null pace that it can impute.
"""
