"""Count unigram tokens of texts with scores shared along a trie.

The words of a text are put into a trie.  The best score of a word's beginning
depends on that beginning alone, so it is computed once for all words that
share it, and a word's token count is read off at its end.
"""

from __future__ import annotations

import math
from functools import cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from larkspur.llm.batches import Memo, annotate

#: Nodes of the trie after which a task starts a new one.
MOST_NODES = 400_000
#: Longest beginning of a word that the trie holds.
STORED = 64
#: Written before each word, as the vocabulary's pieces have it.
SPACE = "▁"


@cache
def piece_scores(model: str) -> dict[str, float]:
    """Log-probabilities of a vocabulary's pieces, by Zipf's law from their order."""
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=model)
    pieces = [vocabulary.id_to_piece(i) for i in range(vocabulary.get_piece_size())
              if not (vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i))]
    total = sum(1 / (rank + 1) for rank in range(len(pieces)))
    return {piece: -math.log((rank + 1) * total) for rank, piece in enumerate(pieces)}


class TokenTrie:
    """Best score and token count of every word beginning met so far."""

    def __init__(self, scores: dict[str, float]):
        self.longest = max(map(len, scores))
        # Every ending of a piece, with its score if it is a piece itself.
        self.endings: dict[str, float | None] = {piece[i:]: None for piece in scores for i in range(len(piece))}
        self.endings.update(scores)
        self.worst = min(scores.values()) - 10  # for each byte of a character that no piece holds
        self.nodes: dict[str, tuple[float, int]] = {"": (0.0, 0)}

    def count(self, word: str) -> int:
        """Fewest-cost token count; at equal scores the segmentation with fewer tokens is taken."""
        nodes, endings = self.nodes, self.endings
        if len(nodes) > MOST_NODES:
            nodes.clear()
            nodes[""] = (0.0, 0)
        if word in nodes:
            return nodes[word][1]
        known = min(len(word), STORED)
        while word[:known] not in nodes:
            known -= 1
        # Long words keep only the scores that later places can reach, not all beginnings as text.
        back = [nodes.get(word[:i], (-math.inf, 0)) for i in range(max(0, known - self.longest), known + 1)]
        first = known + 1 - len(back)
        for end in range(known + 1, len(word) + 1):
            size = len(word[end - 1].encode("utf-8", "surrogatepass"))
            score, tokens = back[end - 1 - first]
            best = (score + size * self.worst, -tokens - size)
            for start in range(end - 1, -1, -1):
                piece = endings.get(word[start:end], 0.0)
                if piece == 0.0:  # no piece ends like this, nor with more before it
                    break
                if piece is not None:
                    score, tokens = back[start - first]
                    if score + piece >= best[0]:
                        best = max(best, (score + piece, -tokens - 1))
            back.append((best[0], -best[1]))
            if end <= STORED:
                nodes[word[:end]] = back[-1]
        return back[-1][1]


def count_tokens(documents: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Replace the text by ``n_tokens``, its unigram tokens over a sentencepiece vocabulary.

    Words are split at white space, and each is written after a space mark.
    Characters outside the vocabulary count one token a byte.  A null or blank
    text has none.
    """
    def start():
        trie = TokenTrie(piece_scores(model))
        counts = Memo(lambda word: trie.count(SPACE + word))
        return lambda texts: [pa.array([sum(map(counts.__getitem__, (value or "").split()))
                                        for value in texts.to_pylist()], pa.int64())]

    return annotate(documents, text, "n_tokens bigint", start, keep_text=False)
