"""Suffix trees of word sequences, for constant-time longest common extensions."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """The suffix tree of a sequence of positive integers, built in one pass by Ukkonen's method.

    An end mark smaller than every symbol is added, so each suffix has a leaf of its own.
    """

    def __init__(self, symbols: list[int]) -> None:
        text = [*symbols, 0]
        self.size = len(text)
        self.children: list[dict[int, int]] = [{}]
        self.starts, self.ends, self.suffix, links = [0], [0], [-1], [0]
        children, starts, ends, suffix = self.children, self.starts, self.ends, self.suffix

        def add(start: int, end: int, of_suffix: int) -> int:
            children.append({})
            starts.append(start)
            ends.append(end)
            suffix.append(of_suffix)
            links.append(0)
            return len(starts) - 1

        node = edge_at = along = pending = 0  # the active point, and the suffixes not yet explicit
        for i, symbol in enumerate(text):
            pending += 1
            unlinked = 0
            while pending:
                if not along:
                    edge_at = i
                child = children[node].get(text[edge_at])
                if child is None:
                    children[node][text[edge_at]] = add(i, self.size, i - pending + 1)
                    links[unlinked], unlinked = node if unlinked else 0, 0
                else:
                    length = min(ends[child], i + 1) - starts[child]
                    if along >= length:
                        node, edge_at, along = child, edge_at + length, along - length
                        continue
                    middle = starts[child] + along
                    if text[middle] == symbol:
                        links[unlinked] = node if unlinked else 0
                        along += 1
                        break
                    fork = add(starts[child], middle, -1)
                    children[node][text[edge_at]] = fork
                    children[fork] = {text[middle]: child, symbol: add(i, self.size, i - pending + 1)}
                    starts[child] = middle
                    links[unlinked], unlinked = fork if unlinked else 0, fork
                pending -= 1
                if node:
                    node = links[node]
                elif along:
                    along -= 1
                    edge_at = i - pending + 1

    def tour(self, descending: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The leaves in the order of an Euler tour, and the depth it rises to before each of them.

        Suffixes come in the order of their symbols, or of the reversed alphabet; the end mark is the
        smallest symbol in both.
        """
        leaves, rises = [], []
        above, depth = [0] * len(self.starts), [0] * len(self.starts)
        todo, lowest = [0], 0
        while todo:
            node = todo.pop()
            lowest = min(lowest, above[node])
            if self.suffix[node] >= 0:
                leaves.append(self.suffix[node])
                rises.append(lowest)
                lowest = self.size
                continue
            kids = self.children[node]
            # The last child goes first, since the stack turns the order round.
            order = sorted(kids, reverse=not descending)
            if descending and order[0] == 0:
                order.append(order.pop(0))
            for symbol in order:
                child = kids[symbol]
                above[child] = depth[node]
                depth[child] = depth[node] + self.ends[child] - self.starts[child]
                todo.append(child)
        return np.array(leaves), np.array(rises)


class CommonExtensions:
    """How far the suffixes at two places agree: the depth of their leaves' lowest common ancestor.

    That is the least depth the Euler tour rises to between the two leaves, which a table of minima over
    spans of two to the power of k leaves gives at once.
    """

    def __init__(self, leaves: np.ndarray, rises: np.ndarray) -> None:
        self.rank = np.empty_like(leaves)
        self.rank[leaves] = np.arange(len(leaves))
        self.minima = [rises.astype(np.int32)]
        while (half := 1 << (len(self.minima) - 1)) * 2 <= len(rises):
            last = self.minima[-1]
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The longest common extension of each pair of different places."""
        a, b = self.rank[a], self.rank[b]
        first, last = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(last - first)[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.minima[k][first[at]], self.minima[k][last[at] - (1 << int(k))])
        return found
