"""Profiling, comparison and anomaly detection on learned trees and parsed lines.

Unless stated otherwise, ``parsed`` is the output of ``parse_lines`` with one tree per ``app``, or a
persisted copy of it. Window functions in this package run over a group's templates or hours, never
its individual lines; operations that depend on line order use ``OrderedGroups``.
"""
