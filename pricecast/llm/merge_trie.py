"""Batched byte-pair encoding using a depth-first traversal of a word trie.

Dropping the last token of an encoding leaves the encoding of a prefix (Berglund and van der Merwe,
2023), so a word's encoding is determined by the last token of each of its prefixes. That token is
the unique suffix of the prefix that is compatible with the last token of the preceding text. It
depends only on the prefix, so it is computed once per trie node.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

# Code point offset that distinguishes a word-final character from the same character mid-word.
_FINAL = 0x1000
MAX_CACHED_STEPS = 400_000


class MergeTable:
    """Tokens reachable from a list of BPE merges, with their symbols and originating merges."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Iterable[Sequence[str]],
        end_of_word_suffix: str,
    ) -> None:
        self.final = _FINAL if end_of_word_suffix else 0
        token_symbols = {
            token: text for text, token in vocabulary.items() if len(text) == 1
        }
        for text in list(token_symbols.values()):
            token_symbols[vocabulary[text + end_of_word_suffix]] = self.spell(text)
        self.made = dict.fromkeys(token_symbols, (-1, -1, -1))
        self.ranks: dict[tuple[int, int], int] = {}
        for rank, (first, second) in enumerate(merges):
            left, right, token = (
                vocabulary[text] for text in (first, second, first + second)
            )
            if token in self.made or left not in self.made or right not in self.made:
                raise ValueError(
                    f"merge {rank} must join earlier tokens into a new one"
                )
            if (
                left in token_symbols
                and right in token_symbols
                and self.stay_apart(left, right)
            ):
                token_symbols[token] = token_symbols[left] + token_symbols[right]
            self.made[token], self.ranks[left, right] = (rank, left, right), rank
        self.tokens = {symbols: token for token, symbols in token_symbols.items()}
        self.sizes = {token: len(symbols) for token, symbols in token_symbols.items()}
        self.prefixes = {
            text[:end] for text in self.tokens for end in range(len(text) + 1)
        }
        self._steps: dict[str, tuple] = {}
        self._may_follow: dict[int, dict[int, bool]] = {}

    def spell(self, word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + self.final)

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether encoding the concatenation of two tokens yields the same two tokens.

        Undoes their merges in reverse order, checking for a merge across the token boundary that
        would take priority over the one just undone. On equal rank, the leftmost merge applies first.
        """
        token_merges = self.made
        ranks = self.ranks
        rank_limit = math.inf
        while ranks.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, left_suffix = token_merges[left]
            right_rank, right_prefix, _ = token_merges[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Return the token ids for each distinct word."""
        if (
            len(self._steps) + sum(map(len, self._may_follow.values()))
            > MAX_CACHED_STEPS
        ):
            self._steps, self._may_follow = {}, {}
        word_by_symbols = {self.spell(word): word for word in words}
        encodings = {}
        transitions = self._steps
        sizes = self.sizes
        # Last token of each prefix of the current path, indexed by prefix length.
        last_tokens = [-1] * (max(map(len, word_by_symbols), default=0) + 1)
        stack = [
            (symbol, node, 0, "")
            for symbol, node in _build_trie(word_by_symbols).items()
        ]
        while stack:
            edge, node, depth, suffix = stack.pop()
            is_leaf = isinstance(node, str)
            for symbol in node[depth:] if is_leaf else edge:
                suffix, candidates = transitions.get(suffix + symbol) or self._step(
                    suffix + symbol
                )
                depth += 1
                for token, size, compatibility_cache in candidates:
                    prev_token = last_tokens[depth - size]
                    if (is_compatible := compatibility_cache.get(prev_token)) is None:
                        is_compatible = compatibility_cache[prev_token] = (
                            self.stay_apart(prev_token, token)
                        )
                    if is_compatible:
                        break
                last_tokens[depth] = token
            if is_leaf:
                tokens = []
                while depth:
                    tokens.append(last_tokens[depth])
                    depth -= sizes[last_tokens[depth]]
                encodings[word_by_symbols[node]] = tokens[::-1]
            else:
                stack += [
                    (symbol, child, depth, suffix) for symbol, child in node.items()
                ]
        return encodings

    def _step(self, path: str) -> tuple:
        """Return the longest suffix of ``path`` that is a token prefix, and the tokens it ends with.

        Each token comes with its length and a cache of its compatibility with preceding tokens,
        where -1 marks the start of a word.
        """
        suffix = path
        while suffix not in self.prefixes:
            suffix = suffix[1:]
        candidates = tuple(
            (token, len(suffix) - start, self._may_follow.setdefault(token, {-1: True}))
            for start in range(len(suffix))
            if (token := self.tokens.get(suffix[start:])) is not None
        )
        self._steps[path] = suffix, candidates
        return suffix, candidates


def _build_trie(words: Iterable[str]) -> dict:
    """Build a trie of nested dicts keyed by symbol.

    A single-word branch is stored as the word itself, and the key "" marks the end of a word.
    """
    root: dict = {}
    for word in words:
        node, depth = root, 1
        for symbol in (*word, ""):
            child = node.setdefault(symbol, word)
            if child is word:
                break
            if isinstance(child, str):
                child = node[symbol] = {child[depth : depth + 1]: child}
            node, depth = child, depth + 1
    return root
