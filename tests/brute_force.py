"""Pure-Python reference implementation of tree learning, used to verify the Spark jobs."""

from __future__ import annotations

import re
from collections import defaultdict
from typing import NamedTuple

from loggrove.functions.tokens import Tokenizer
from loggrove.settings import TreeSettings


class ReferenceTree(NamedTuple):
    """Line counts by node path, and (path, is_matched) by line ID."""

    counts: dict[str, int]
    places: dict[int, tuple[str, bool]]


def tokenize(message: str, tokenizer: Tokenizer = Tokenizer()) -> list[str]:
    text = "".join(
        character for character in message if character not in tokenizer.deleted
    )
    tokens = re.split(f"[{re.escape(tokenizer.delimiters)}]+", text)
    while text and tokens and not tokens[-1]:
        tokens.pop()
    return tokens


def get_path_segment(tokens: list[str], depth: int) -> str:
    if depth == len(tokens):
        return "/$"
    return "/=" + tokens[depth].replace("%", "%25").replace("/", "%2F")


def learn(
    messages: dict[int, str],
    settings: TreeSettings = TreeSettings(),
    tokenizer: Tokenizer = Tokenizer(),
) -> ReferenceTree:
    tokens = {
        line_id: tokenize(message, tokenizer) for line_id, message in messages.items()
    }
    tree = ReferenceTree({}, {})

    def build_subtree(path: str, depth: int, line_ids: list[int]) -> None:
        tree.counts[path] = len(line_ids)
        ids_by_segment = defaultdict(list)
        for line_id in line_ids:
            is_matched = depth == settings.max_levels or depth > len(tokens[line_id])
            tree.places[line_id] = (path, is_matched)
            if not is_matched:
                ids_by_segment[get_path_segment(tokens[line_id], depth)].append(line_id)
        children = {
            segment: ids
            for segment, ids in ids_by_segment.items()
            if len(ids) / len(line_ids) > settings.theta1
        }
        coverage_threshold = settings.theta2 if len(children) == 1 else settings.theta3
        if (
            ids_by_segment
            and sum(map(len, children.values())) / len(line_ids) <= coverage_threshold
        ):
            children = {
                "/<*>": [line_id for ids in ids_by_segment.values() for line_id in ids]
            }
        for segment, ids in children.items():
            build_subtree(path + segment, depth + 1, ids)

    build_subtree("", 0, list(messages))
    return tree


def match_message(
    counts: dict[str, int], message: str, max_levels: int = 11
) -> tuple[str, bool]:
    """Return the deepest path a message reaches in a learned tree, and whether it matches."""
    tokens, path = tokenize(message), ""
    for depth in range(min(max_levels, len(tokens) + 1)):
        matches = [
            segment
            for segment in ("/<*>", get_path_segment(tokens, depth))
            if path + segment in counts
        ]
        if not matches:
            return path, False
        path += matches[0]
    return path, True
