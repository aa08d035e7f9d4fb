"""Operators that learn parser trees and route log lines through them.

The operators exchange four kinds of table. Each starts with the grouping columns ``by``, which
identify the tree.

placed lines
    One row per line, with the ``path`` and ``depth`` of the deepest node it is assigned to so far.
votes
    One row per node and next-token value: the node's ``path``, ``depth`` and ``line_count``, the
    value as a path ``segment``, and its ``n_votes``.
forks
    One row per node that received votes, and per root: ``path``, ``depth``, ``line_count``,
    ``n_votes`` and ``children``, an array of (``segment``, ``line_count``).
nodes
    One row per node: the format in which trees are stored and reported.
"""
